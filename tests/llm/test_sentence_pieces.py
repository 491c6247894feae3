"""Tests that the table-based encoder and the decoder exactly match the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from assaylake.llm import queries, recipe
from assaylake.llm.piece_table import PieceDecoder, PieceEncoder
from assaylake.llm.sentence_pieces import SentencePieces
from assaylake.llm.tokens import vocabulary_file
from tests.llm.corpus import documents, make_edge_case_documents, get_executed_plan


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_file(recipe.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def test_encoder_matches_library_on_all_pieces_and_random_concatenations(path, library):
    rng = random.Random(4)
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    # Runs of a repeated character exercise tied scores and overlapping merges.
    fragments = [
        character * length for character in " a=-." for length in range(1, 40)
    ] + list("▁\n\té🧿\x00漢") * 20
    texts = [
        *pieces,
        *("".join(rng.choices(pieces, k=3)) for _ in range(10_000)),
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)),
    ]
    assert PieceEncoder(path).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_decoder_matches_library_on_random_token_ids(path, library):
    rng = random.Random(5)
    edge_case_ids = [
        library.piece_to_id(piece)
        for piece in ("<unk>", "<s>", "</s>", "<0x20>", "▁", "▁▁")
    ]
    candidate_ids = (
        edge_case_ids * 40 + list(range(259)) + rng.sample(range(len(library)), 200)
    )
    sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(5000)]
    actual = PieceDecoder(path).decode(
        pa.array([None, *sequences], pa.list_(pa.int32()))
    )
    assert actual.to_pylist() == ["", *map(library.decode, sequences)]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_encodes_and_decodes_edge_case_rows(scattered, path, library, rows):
    model = SentencePieces(scattered, path)
    encoded_df = documents(scattered, rows).withColumn("pieces", model.encode("text"))
    actual = encoded_df.withColumn("decoded", model.decode("pieces")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.pieces == library.encode(row.text or "")
        assert (row.decoded, row.ids) == (library.decode(row.pieces), "ids")


def test_sample_digests_match_library(spark, sample, library):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    table = pq.read_table(sample / "documents.parquet")
    expected = [
        (
            doc_id,
            len(ids),
            compute_digest(",".join(map(str, ids))),
            compute_digest(library.decode(ids)),
        )
        for doc_id, ids in zip(
            table["doc_id"].to_pylist(), library.encode(table["text"].to_pylist())
        )
    ]
    result_df = queries.sentence_piece_digests(spark, str(sample))
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("_encode_batch") == 1
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
