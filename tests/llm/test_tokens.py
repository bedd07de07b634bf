import math
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.recipe import packing_encoding, store_encoding
from ledgerloom.llm.tokens import encoding, perfect_hash
from ledgerloom.llm.tokens.encoding import Encoding, vocabulary_path
from ledgerloom.llm.tokens.packing import (
    OpenSequences,
    assemble_sequences,
    pack_documents,
)
from ledgerloom.llm.tokens.store import TokenReader, TokenStore, write_token_store
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_docs_from_texts,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*" \n\t\x0b\x1c\x85\xa0^'sΣİé.,1J̌́", "word", "Word", "<|endoftext|>"]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def reference_encoder(config: Encoding):
    tokenizer = Tokenizer.from_file(config.path)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        config.end_id,
    ]


def token_checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def reference_pieces(rows, capacity=2048):
    encode = reference_encoder(packing_encoding())
    for doc_id, text, *_ in rows:
        ids = encode(text)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(
                ids[start : start + capacity]
            ), token_checksum(ids[start : start + capacity])


def validated_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    seq_lengths = []
    for _, group in groupby(
        sorted(pieces, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, lengths = zip(*[(row.offset, row.length) for row in group])
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        seq_lengths.append(sum(lengths))
    return seq_lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 50)
    config = Encoding(vocabulary_path(name), end_id=7)
    encode = config.load()
    reference_encode = reference_encoder(config)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        assert encode(pa.array(texts)).to_pylist() == [
            reference_encode(text) for text in texts
        ]

    assert_matches_reference()


def test_word_level_tokenizer_reuses_cached_words(monkeypatch):
    encode = packing_encoding().load()
    encode(pa.array(["Some words, and more."]))
    monkeypatch.setattr(encoding, "to_list", None)
    assert encode(pa.array(["More, words."])).to_pylist() == [
        reference_encoder(packing_encoding())("More, words.")
    ]


@pytest.mark.parametrize("capacity", [1, 63, 64, 100])
def test_segment_tree_finds_best_fit_sequence(capacity):
    rng = random.Random(capacity)
    sequences = OpenSequences(capacity)
    free_space = {}
    for length in [rng.randint(1, capacity) for _ in range(1000)]:
        best_fit = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        sequence, offset = sequences.place(length)
        assert free_space.get(sequence, capacity) == best_fit == capacity - offset
        free_space[sequence] = best_fit - length


def test_corpus_packing_is_lossless_and_efficient(spark, corpus_dir, corpus_rows):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert_rows_equal([row[:5] for row in pieces], reference_pieces(corpus_rows))
    seq_lengths = validated_sequence_lengths(pieces)
    assert max(seq_lengths) <= 2048 and len(seq_lengths) <= 1.005 * math.ceil(
        sum(seq_lengths) / 2048
    )


def test_reported_checksums_are_computed_from_packed_ids(
    spark, corpus_dir, monkeypatch
):
    def pack_with_corrupt_ids(*args, **kwargs):
        # Deliberately corrupt the output by giving every packed piece the same dummy token IDs.
        return pack_documents(*args, **kwargs).withColumn("ids", lit([1, 2]))

    monkeypatch.setattr(queries, "pack_documents", pack_with_corrupt_ids)
    assert {
        row.ids_crc32 for row in queries.packed_pieces(spark, corpus_dir).collect()
    } == {token_checksum([1, 2])}


def test_pooled_packing_is_efficient_and_independent_of_partitioning(
    spark, corpus_rows
):
    docs = make_docs_df(spark, corpus_rows)
    pack = lambda df: pack_documents(
        df, packing_encoding(), with_ids=False, pool_documents=300
    ).collect()
    seq_lengths = validated_sequence_lengths(pieces := pack(docs))
    assert (
        max(seq_lengths) <= 2048 and len(seq_lengths) <= 1.02 * sum(seq_lengths) / 2048
    )
    assert_rows_equal(pack(docs.repartition(5)), pieces)


def test_packed_edge_case_rows_match_reference(odd):
    pieces = pack_documents(
        with_conflicting_columns(odd, "pool", "length", "ids"), packing_encoding()
    ).collect()
    assert_rows_equal([row[:5] for row in pieces], reference_pieces(EDGE_CASE_ROWS))
    assert max(validated_sequence_lengths(pieces)) == 2048 and all(
        token_checksum(row.ids) == row.ids_crc32 for row in pieces
    )


def test_duplicate_rows_are_distributed_across_pools(spark, crowded):
    docs = spark.range(400, numPartitions=16).selectExpr(
        "bigint(NULL) AS doc_id", "string(NULL) AS text"
    )
    seq_lengths = validated_sequence_lengths(
        pack_documents(docs, packing_encoding(), pool_documents=100).collect()
    )
    assert sum(seq_lengths) == 400 and max(seq_lengths) <= 200


def test_assembled_sequences_preserve_piece_order(spark):
    texts = ["a a a a a", "b b b", "c", "d d d"]
    ids = list(map(reference_encoder(packing_encoding()), texts))
    sequences = assemble_sequences(
        pack_documents(
            make_docs_from_texts(spark, texts), packing_encoding(), capacity=8
        )
    )
    assert_rows_equal(
        sequences,
        [(0, ids[0] + ids[2], [0, 2], [0, 6]), (1, ids[1] + ids[3], [1, 3], [0, 4])],
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.column_stack([np.arange(size) // 3 - 5, np.arange(size) % 3 - 1])
    pilots = perfect_hash.find_pilots(keys)
    assert sorted(
        perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_bins(keys, size)], size
        )
    ) == list(range(size))
    with pytest.raises(ValueError):
        perfect_hash.find_pilots(np.vstack([keys, keys[:1]]))


def test_corpus_round_trips_through_store(spark, corpus_dir, corpus_rows):
    encoded_docs = list(
        map(reference_encoder(store_encoding()), [row[1] for row in corpus_rows])
    )
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), token_checksum(ids))
        for row, start, ids in zip(corpus_rows, starts, encoded_docs)
    ]
    assert_rows_equal(queries.stored_tokens(spark, corpus_dir), expected)


def test_edge_case_rows_are_stored_in_order_and_retrievable_by_key(
    spark, odd, crowded, tmp_path
):
    path = str(tmp_path / "a store")
    encode = reference_encoder(store_encoding())
    store = write_token_store(
        with_conflicting_columns(odd, "shard", "split", "copy"),
        store_encoding(),
        path,
        part_keys=3,
    )
    rows = store.fetch(store.keys(spark)).orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in rows],
        [(row[0], encode(row[1])) for row in EDGE_CASE_ROWS],
    )
    assert [row.doc_id for row in rows] == [
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        2**62,
        None,
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    payload = b"".join(
        file.read_bytes()
        for file in sorted((tmp_path / "a store" / "tokens").glob("*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token for row in rows for token in row.ids
    ]
    reader = TokenReader(path)
    assert all(reader.ids(row.doc_id, row.copy).tolist() == row.ids for row in rows)


def test_store_ignores_unknown_keys_and_orphan_files_but_fails_on_truncated_shards(
    spark, tmp_path
):
    path = tmp_path / "store"
    uint32_encoding = Encoding(store_encoding().path, end_id=70_000)
    docs = make_docs_from_texts(spark, [generate_text(seed, 20) for seed in range(50)])
    store = write_token_store(docs, uint32_encoding, str(path))
    assert TokenStore.open(store.uri) == store and store.id_type == "<u4"
    shards = list((path / "tokens").glob("*.bin"))
    # Simulate an orphan file left by a task that failed mid-write.
    (path / "tokens" / "00000000-lost.bin").write_bytes(b"junk")
    fetched = store.fetch(spark.range(48, 2000).toDF("doc_id")).collect()
    assert_rows_equal(
        [(row.doc_id, row.ids[-1]) for row in fetched], [(48, 70_000), (49, 70_000)]
    )
    with pytest.raises(KeyError):
        TokenReader(str(path)).ids(50)
    with pytest.raises(FileExistsError):
        write_token_store(docs, uint32_encoding, str(path))
    for shard in shards:
        shard.write_bytes(b"")
    with pytest.raises((OSError, ValueError)):
        TokenReader(str(path)).ids(49)


def test_empty_input(spark, empty, tmp_path):
    store = write_token_store(empty, store_encoding(), str(tmp_path / "store"))
    assert (
        store.fetch(store.keys(spark)).collect()
        == pack_documents(empty, packing_encoding()).collect()
        == []
    )
    with pytest.raises(KeyError):
        TokenReader(store.uri).ids(0)
