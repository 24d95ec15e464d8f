"""Encoding by certain cuts gives what the tokenizers library gives, and decodes alike."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundspark.llm.subwords import FragmentEncoder, decode_documents, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Invented texts with what could break the cuts: special names, marks that combine, signs, scripts, no white space.
TEXTS = [None, "", " \t\n", "Hello wörld's <|endoftext|>x  naïve", "<|startoftext|><|endoftext|>", "é ́a", "ΣΑΣ İx ǅ",
         "日本語テキスト", "don't we'll'd", "a b c\x85d", "x" * 5000, "q7zx&&jqvk" * 800, "\x00\x1c\x7f ~", "🙂🙃 ok", "Hello"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_documents_encode_and_decode_like_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' ids", "1 `a.b`")
    rows = {r.doc_id: r for r in decode_documents(encode_documents(docs, PATH), PATH).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].text == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), PATH).count() == 0


def test_any_text(library):
    own = FragmentEncoder(PATH)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=60))
    def same(text):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    same()


def test_fragments_are_cut_where_no_token_joins():
    own = FragmentEncoder(PATH)
    fragments = own.fragments("q7zxjqvk")
    assert "".join(fragments) == "q7zxjqvk" and len(fragments) > 1
    assert all(a[-1] + b[0] not in own.together for a, b in zip(fragments, fragments[1:]))
