import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylens.llm import tokens
from staylens.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_packing,
    tokenize_pieces,
)
from staylens.llm.queries import TOKENIZER_FILE, packed_pieces, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_collisions_resolved,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import make_dataframe, rows_of

CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint"


def assert_contiguous(chunks, capacity):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, file, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 300)
    tokenizer_json = Path(tokenizer_dir, file).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = tokens.build_encoder(tokenizer_json)
    assert hasattr(encode, "__self__") == (file == TOKENIZER_FILE)
    rng = random.Random(0)
    fragments = [
        *map(chr, range(256)),
        *"Σςİ東🌴\u0301\u2003",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    fragments += ["<|ENDOFTEXT|>", *[" ", " ", "the", "Ab", "é", "."] * 40]
    batches = [
        ["".join(rng.choices(fragments, k=40)) for _ in range(100)] for _ in range(12)
    ]
    for texts in [EDGE_CASE_TEXTS, [None], *batches]:
        encoded = encode(pa.array(texts, "string")).tolist()
        actual = [np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded]
        assert actual == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
        ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_assigns_each_rank_once_without_gaps_or_overflow(histogram):
    sequence_lengths = Counter()
    ranks = defaultdict(list)
    for (
        length,
        first_rank,
        first_sequence,
        num_sequences,
        chunks_per_sequence,
        offset,
    ) in plan_packing(histogram, 32):
        ranks[length] += range(
            first_rank, first_rank + chunks_per_sequence * num_sequences
        )
        for sequence_id in range(first_sequence, first_sequence + num_sequences):
            assert sequence_lengths[sequence_id] == offset
            sequence_lengths[sequence_id] += chunks_per_sequence * length
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths))) and all(
        0 < n <= 32 for n in sequence_lengths.values()
    )
    assert sum(n_tokens <= 16 for n_tokens in sequence_lengths.values()) <= 1


def test_plan_fills_pattern_with_most_remaining_capacity_first():
    assert plan_packing({7: 2, 6: 1, 3: 2}, 10) == [
        (7, 0, 0, 2, 1, 0),
        (6, 0, 2, 1, 1, 0),
        (3, 0, 2, 1, 1, 6),
        (3, 1, 0, 1, 1, 7),
    ]


def test_plan_for_large_corpus_has_bounded_size_and_high_utilization():
    rng = random.Random(1)
    histogram = {
        length: int(1e8 * rng.random() * 0.999**length) + 1 for length in range(1, 4097)
    }
    plan = plan_packing(histogram, 4096)
    num_sequences = max(step.first_sequence + step.sequences for step in plan)
    assert len(plan) < 2 * 4096 * 14
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.995 * 4096 * num_sequences
    )


def test_documents_round_trip_through_assembled_sequences(spark, tokenizer_dir):
    rng = random.Random(2)
    tokenizer_path = f"{tokenizer_dir}/{TOKENIZER_FILE}"
    texts = [*EDGE_CASE_TEXTS, "a " * 99, "a " * 100]
    texts += [random_text(rng, rng.randint(1, 90)) for _ in range(80)]
    docs = with_colliding_columns(documents(spark, texts), "length", "ids", "offset")
    packed = pack_pieces(
        tokenize_pieces(docs, tokenizer_path, end_id=2, capacity=100), 100
    )
    chunks = sorted(packed.collect(), key=lambda chunk: chunk.start)
    sequence_lengths = assert_contiguous(chunks, 100)
    assert_collisions_resolved(chunks, "length", "ids", "offset")

    sequences = {}
    for sequence_id, token_ids, n_tokens, _ in assemble_sequences(
        packed, 7, 100
    ).collect():
        sequences[sequence_id] = np.frombuffer(token_ids, "<u4").tolist()
        padding = 0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        assert (
            n_tokens == sequence_lengths[sequence_id]
            and sequences[sequence_id][n_tokens:] == [7] * padding
        )
    reconstructed = [[] for _ in texts]
    for chunk in chunks:
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert reconstructed == [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts
    ]


def test_packing_is_partition_independent_with_skewed_lengths_and_duplicate_keys(spark):
    chunks = make_dataframe(
        spark,
        [(i // 2 or None, 0, 3 if i % 5 else 4) for i in range(500)],
        CHUNK_SCHEMA,
    )
    packed = pack_pieces(chunks, 12)
    assert len(assert_contiguous(packed.collect(), 12)) == 134
    assert rows_of(pack_pieces(chunks.repartition(7), 12)) == rows_of(packed)


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark, tokenizer_dir):
    empty_chunks = tokenize_pieces(
        documents(spark, []), f"{tokenizer_dir}/{TOKENIZER_FILE}", 2
    )
    assert assemble_sequences(pack_pieces(empty_chunks)).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_dataframe(
                spark, [(1, 0, 0), (2, 0, None), (3, 0, 9), (4, 0, 8)], CHUNK_SCHEMA
            ),
            8,
        )


def test_sample_corpus_has_low_padding_and_correct_checksums(
    spark, corpus_dir, tokenizer_dir
):
    chunks = packed_pieces(spark, corpus_dir).collect()
    sequence_lengths = assert_contiguous(chunks, 4096)
    assert sum(sequence_lengths.values()) > 0.99 * 4096 * len(sequence_lengths)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    token_ids_by_doc = {
        doc.doc_id: tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        for doc in read_corpus_table(spark, corpus_dir, "documents").collect()
    }
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids_by_doc.values()))
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        token_ids = np.array(token_ids_by_doc[doc_id], "<u4")
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[start : start + length]),
            len(token_ids),
        )
