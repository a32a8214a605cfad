"""Piece ids, aligned tokens and repaired conversations against the original libraries and plain versions.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from sparkfit.llm import byte_pairs, conversations, token_alignment, word_pieces

SCHEMA = "doc_id long, text string, links string, row string, place string, _id string"


def odd_texts() -> list[str | None]:
    draw = random.Random(8)
    parts = [
        *["a", "the", "ing", " ", "  ", "\n", "\r\n", "\t", "é", "é", "漢字", "😀", "ﬁ", "Ⅷ", "　", "\x00", "\x1c"],
        *["<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>", "====", "();\r", "{", "aaaa", "12", "'ll", "Word", "!?"],
    ]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 25))) for _ in range(250)]
    return [None, "", " ", "\n", "a▁b", "▁", "z" * 20_000, "ab \n" * 5_000, *texts, *texts[:3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 9 else None, text, "own", "own", "own", "own") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_proto=word_pieces.read_model())


def test_piece_ids_and_decoded_texts_equal_the_librarys(docs, pieces):
    model = word_pieces.read_model()
    rows = word_pieces.decode_pieces(word_pieces.encode_pieces(docs, model), model).collect()
    assert len(rows) == len(odd_texts())
    for row in rows:
        ids = pieces.encode(row.text or "")
        assert row.piece_ids == ids and row.decoded == pieces.decode(ids) and row._id == "own"


def test_document_digests_of_pieces(spark, data_root, pieces):
    folder = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = word_pieces.document_pieces(spark, folder).collect()
    for row in rows:
        ids = pieces.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(pieces.decode(ids).encode()).hexdigest()


def spans(ids: list[int], token_bytes: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, end and id of every token."""
    ends = list(accumulate(map(len, token_bytes)))
    return list(zip([0, *ends], ends, ids))


def plain_alignment(a: list[tuple[int, int, int]], b: list[tuple[int, int, int]]) -> tuple[str, list[tuple[int, int]]]:
    groups, links = [], []
    for cut in sorted({end for _, end, _ in a} & {end for _, end, _ in b}):
        inside = [[side.pop(0) for _ in range(sum(end <= cut for _, end, _ in side[:50]))] for side in (a, b)]
        groups.append("|".join(",".join(str(i) for _, _, i in side) for side in inside))
        links += [(i, j) for s, e, i in inside[0] for t, f, j in inside[1] if s < f and t < e]
    return ";".join(groups), links


def test_alignment_equals_a_comparison_of_all_tokens(docs, pieces):
    ranks, model = byte_pairs.read_ranks(), word_pieces.read_model()
    tokens, texts = byte_pairs.merge_table(ranks).tokens, word_pieces.piece_table(model).texts
    encoder = token_alignment.Aligner(ranks, word_pieces.piece_table(model)).encoding
    rows = token_alignment.rate_links(token_alignment.align_tokens(docs, ranks, model)).collect()
    want, usual = [], Counter()
    for row in rows:
        a_ids, b_ids = encoder.encode_ordinary(" " + (row.text or "")), pieces.encode(row.text or "")
        if b"".join(texts[i] for i in b_ids) != (" " + (row.text or "")).encode():
            a_ids, b_ids = [], []
        groups, links = plain_alignment(spans(a_ids, [tokens[i] for i in a_ids]), spans(b_ids, [texts[i] for i in b_ids]))
        usual.update(set(links))
        want.append((groups, len(a_ids), len(b_ids), groups.count("|"), len(links), links))
    most: dict[int, int] = {}
    for (a_id, _), n in usual.items():
        most[a_id] = max(n, most.get(a_id, 0))
    for row, (*sizes, links) in zip(rows, want):
        assert [row.groups, row.n_a, row.n_b, row.n_groups, row.n_links] == sizes
        assert row.n_best == sum(usual[link] == most[link[0]] for link in links)
        assert row.count_sum == sum(usual[link] for link in links)
        assert (row.place, row._id) == ("own", "own")


def test_both_forms_of_the_byte_level_vocabulary_agree():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    assert isinstance(whole.decoder, ByteLevel)
    aligner = token_alignment.Aligner(byte_pairs.read_ranks(), word_pieces.piece_table(word_pieces.read_model()))
    for text in filter(None, odd_texts()):
        ids = [i for word in aligner.words(" " + text) for i in aligner.encoding.encode_ordinary(word)]
        assert ids == whole.encode(" " + text, add_special_tokens=False).ids


def cheapest(roles: str, faults: str, begin: str = "start") -> dict[str, tuple[int, str]]:
    """All edits in order of cost, then letters, until every stack top at the end is reached."""
    waiting, found, seen = [(0, "", 0, begin)], {}, set()
    while waiting:
        cost, audit, at, top = heapq.heappop(waiting)
        if (at, top) in seen:
            continue
        seen.add((at, top))
        if at == len(roles):
            found[top] = cost, audit
        options = [("I", 2, role, 0) for role in "ua"]
        if at < len(roles):
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, top))
            if faults[at] not in "bd":
                late = faults[at] == "t"
                options += [("K", late, roles[at], 1), *(("R", 2 + late, role, 1) for role in "ua")]
        for edit, price, role, used in options:
            if after := conversations.SHIFTS.get((top, role)):
                heapq.heappush(waiting, (cost + price, audit + edit, at + used, after))
    return found


def test_repairs_are_the_cheapest_and_do_not_depend_on_segments():
    draw = random.Random(6)
    for size in [*range(12)] * 20 + [350]:
        roles = "".join(draw.choice("suaua-") for _ in range(size))
        faults = "".join(draw.choice("----bdt") for _ in range(size))
        whole = conversations.parse(roles, faults)
        assert whole == cheapest(roles, faults)
        cuts = sorted(draw.randrange(size + 1) for _ in range(3))
        segments = [
            {
                "first": a + 1,
                "roles": roles[a:b],
                "paths": [
                    {"begin": begin, "end": end, "cost": cost, "audit": audit}
                    for begin in conversations.TOPS
                    for end, (cost, audit) in conversations.parse(roles[a:b], faults[a:b], begin).items()
                ],
            }
            for a, b in zip([0, *cuts], [*cuts, size])
        ]
        cost, parts = conversations.join_segments(segments)
        assert (cost, "".join(part["audit"] for part in parts)) == min(whole[top] for top in ("start", "pairs") if top in whole)


def test_a_damaged_conversation_is_repaired(spark):
    rows = [
        (1, 4, "assistant", "Fine.", "own"),
        (1, 0, "system", "Be short.", "own"),
        (1, 1, "user", "How are you?", "own"),
        (1, 1, "user", "How are you?", "own"),
        (1, 5, "user", "And the weath", "own"),
        (2, None, None, None, "own"),
        (None, 3, "user", "Hi!", "own"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")
    done = conversations.repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in done.conversations.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (2, 0, 1, 1, 1, 6, "KKDKD"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI")}
    texts = [(r.role, r.text) for r in done.turns.where("conv_id = 1").orderBy("segment", "place").collect()]
    assert texts == [("system", "Be short."), ("user", "How are you?"), ("assistant", "Fine.")]


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks, model = byte_pairs.read_ranks(), word_pieces.read_model()
    assert word_pieces.decode_pieces(word_pieces.encode_pieces(none, model), model).count() == 0
    assert token_alignment.rate_links(token_alignment.align_tokens(none, ranks, model)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [df.count() for df in conversations.repair_conversations(turns)] == [0, 0]
