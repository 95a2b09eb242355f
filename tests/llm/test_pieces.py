import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from daywatch.llm.pieces import encode_documents
from daywatch.llm.queries import (
    TOKENIZER_FILE,
    piece_round_trips,
    load_tokenizer_from_dir,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    make_df,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    *"▁ a aa the ing = - <s> </s> <unk> <0x41> é 𠀀 1".split(),
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer_from_dir()


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece(tokenizer, library, texts):
    assert tokenizer.encode_array(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=150, deadline=None, database=None)
@given(
    id_lists=st.lists(
        st.lists(st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(tokenizer, library, id_lists):
    decoded = tokenizer.decode_array(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_encode_handles_long_words_and_repeated_spaces(tokenizer, library):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    texts = [
        long_word,
        *(
            unit * count
            for unit in (" ", "a", "=-", "ha")
            for count in (127, 128, 255, 256, 257, 3000)
        ),
    ]
    assert tokenizer.encode_array(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_rejects_out_of_range_token_id(tokenizer):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        tokenizer.decode_array(pa.array([[32_000]]))


def test_encoding_edge_cases_preserves_row_order_without_shuffle(
    spark, tokenizer, library
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (9, "many words " * 300_000),
    ]
    documents = with_conflicting_columns(make_df(spark, rows))
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids))
        for doc_id, text in rows
    ]
    encoded = encode_documents(documents, tokenizer)
    assert list(
        map(tuple, encoded.collect())
    ) == expected and "Exchange" not in get_physical_plan(encoded)
    decoded = documents.select(tokenizer.decode(tokenizer.encode("text"))).collect()
    assert [row[0] for row in decoded] == [row[2] for row in expected]
    assert encode_documents(make_df(spark, []), tokenizer).isEmpty()


def test_round_trip_digests_match_sentencepiece_on_sample_data(
    spark, sample_dir, library
):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text)
        texts = (",".join(map(str, ids)), library.decode(ids))
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = sorted((row.doc_id, *compute_digests(row.text)) for row in documents)
    assert sorted(piece_round_trips(spark, sample_dir).collect()) == expected
