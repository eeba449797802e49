import os
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from keystride.llm import queries
from keystride.llm.huffman import HuffmanCode
from keystride.llm.tokenizer import SharedTokenizer
from keystride.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, read_sample_rows
from tests.support import assert_rows_equal, collect_rows


def load_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.from_counts(np.array(counts), max_bits).lengths.astype(int)
    all_codes = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(
        np.dot(sorted(counts)[::-1], code)
        for code in all_codes
        if sum(2.0**-bits for bits in code) <= 1
    )
    assert (
        np.dot(counts, lengths) == min_cost
        and lengths.max() <= max_bits
        and (2.0**-lengths).sum() == 1
    )


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8)).encode(
        np.array([2, 4, 0, 3]), block_ids=2
    )
    assert bits == bytes([0b0_10_110_11, 0b1_0000000]) and list(checkpoints) == [0, 3]


@pytest.mark.parametrize(
    ("counts", "max_bits"),
    [([0, 5], 8), ([2**power for power in range(40)], 24), ([1] * 256, 8)],
)
def test_blocks_decode_independently_from_checkpoints(counts, max_bits):
    code = HuffmanCode.from_counts(np.array(counts), max_bits)
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 1000)
    bits, checkpoints = code.encode(ids, block_ids=64)
    assert np.array_equal(code.decode(bits, checkpoints, 64).ravel()[:1000], ids)
    assert np.array_equal(
        code.decode(bits, checkpoints[9:10], 64)[0], ids[9 * 64 : 10 * 64]
    )


def test_huffman_code_rejects_oversized_alphabet_and_unknown_symbols():
    with pytest.raises(ValueError, match="room for 5"):
        HuffmanCode.from_counts(np.ones(5, np.int64), max_bits=2)
    with pytest.raises(ValueError, match="no code"):
        HuffmanCode.from_counts(np.array([1, 0, 1]), max_bits=2).encode(
            np.array([1]), 4
        )


def test_per_word_encoding_matches_reference_tokenizer(spark):
    encoder = SharedTokenizer.load(spark, queries.TRAINING_TOKENIZER).encoder
    reference_encode = load_reference_encoder(queries.TRAINING_TOKENIZER)
    edge_cases = [
        *"aZ.,' \n\x0b\x1c\x85\xa0́Σİ7",
        "'s",
        "'LL",
        "Word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(st.sampled_from(edge_cases) | st.text(max_size=3)).map("".join))
    @example(
        " ".join(f"a{chr(codepoint)}b {chr(codepoint)}," for codepoint in range(0x250))
    )
    def assert_matches_reference(text):
        packed = encoder.encode_all(pa.array([b"before", text.encode(), b""]).slice(1))
        assert [
            np.frombuffer(ids, np.uint16).tolist() for ids in packed.to_pylist()
        ] == [reference_encode(text), []]

    assert_matches_reference()


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_docs_round_trip_in_order(spark, odd_docs, tmp_path, tokenizer):
    output_dir = str(tmp_path / "token files")
    encode = load_reference_encoder(tokenizer)
    write_token_files(
        odd_docs, output_dir, tokenizer, end_id=2, block_ids=16, segment_ids=100
    )
    rows = collect_rows(read_token_files(spark, output_dir).orderBy("start"))
    docs = [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, ids in rows]
    assert sorted(docs, key=str) == sorted(
        [(row.doc_id, [*encode(row.text), 2]) for row in EDGE_CASE_DOCS], key=str
    )
    assert [doc_id for doc_id, _ in docs] == [
        None,
        None,
        *sorted(row.doc_id for row in EDGE_CASE_DOCS if row.doc_id),
    ]
    assert [start for _, start, _ in rows] == [
        0,
        *np.cumsum([len(ids) for _, ids in docs])[:-1],
    ]


def test_range_read_prunes_segments_and_full_read_detects_corruption(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    docs_df = documents(spark, [(i, generate_text(50, i)) for i in range(20)])
    write_token_files(
        docs_df, str(output_dir), queries.TRAINING_TOKENIZER, end_id=2, segment_ids=100
    )
    offsets = dict(
        collect_rows(read_token_files(spark, str(output_dir)).select("doc_id", "start"))
    )
    last_part = max(output_dir.glob("part-*"))
    # Deliberately corrupt the last part file.
    last_part.write_bytes(last_part.read_bytes()[:-3] + b"bad")
    assert_rows_equal(
        read_token_files(spark, str(output_dir), offsets[3] - 1, offsets[5]).select(
            "doc_id"
        ),
        [(2,), (3,), (4,)],
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(
    spark, no_docs, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(no_docs, output_dir, queries.TRAINING_TOKENIZER, end_id=2)
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, output_dir, queries.TRAINING_TOKENIZER, end_id=2)


def test_token_file_digests_match_reference_tokenizer(
    spark, sample_dir, production_settings
):
    encode = load_reference_encoder(queries.TRAINING_TOKENIZER)
    offset = 0
    expected = []
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(queries.compute_token_file_digests(spark, sample_dir), expected)
