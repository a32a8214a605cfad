"""Each corpus operator against a plain version of the same job, on small rows that include odd ones.

All texts here are made up for the tests.
"""

from __future__ import annotations


import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sparkfit.llm import (
    byte_pairs,
    exact_copies,
    language,
    line_quality,
    mixture,
    near_copies,
    passages,
    personal_data,
    repetition,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, size string"



def odd_texts(n: int, seed: int = 3) -> list[str | None]:
    draw = random.Random(seed)
    shared = " ".join(f"p{i}" for i in range(30))
    parts = ["a", "b", "c", "é漢😀", "x\ny", "#", "\t", shared, "1.2.3.4", "me@x.org", "+1 212 555 0199", "!!!"]
    texts = [" ".join(draw.choice(parts) for _ in range(draw.randrange(0, 25))) for _ in range(n)]
    return [None, "", "\n\n", "a " * 3000, "z" * 50_000, "12345678901234567890 " * 200, *texts]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with a null identifier, a whole row repeated, null columns, and columns named like results."""
    rows = [(i, text, None, None if i % 3 else "s", None, "own", "own", "own") for i, text in enumerate(odd_texts(150))]
    rows += [rows[9], (None, "no identifier", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_every_operator_returns_no_rows_for_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ranks = byte_pairs.read_ranks()
    field = line_quality.fit_quality(none, labels)
    model = toxicity.fit_toxicity(none, labels, toxicity.learns_from())
    results = [
        exact_copies.mark_copies(none),
        near_copies.mark_near_copies(none),
        passages.remove_repeated_passages(none),
        mixture.mix_sources(none),
        personal_data.find_personal_data(none),
        repetition.apply_repetition_rules(none),
        byte_pairs.decode_ids(byte_pairs.encode_texts(none, ranks), ranks),
        line_quality.score_quality(none, field),
        toxicity.score_toxicity(none, model),
        language.identify_languages(none, language.fit_languages([], [])),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_exact_copies_keep_the_largest_identifier_even_if_digests_collide(odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    sizes = Counter(text for _, text in rows)
    for digest in (exact_copies.sha256_of, lambda text: F.length(text).cast("string")):
        marked = exact_copies.mark_copies(odd_docs, digest_of=digest).collect()
        assert len(marked) == len(rows)
        for row in marked:
            same = [i for i, text in rows if text == (row.text or "")]
            assert row.keep_id == max((i for i in same if i is not None), default=None)
            assert row.group_size == sizes[row.text or ""]
        assert Counter(r.text or "" for r in marked if r.kept) == Counter(set(sizes))


def test_passages_match_a_plain_search(odd_docs):
    rows = {(r.doc_id if r.doc_id is not None else -1): WORD.findall(r.text or "") for r in odd_docs.collect()}
    first: dict[tuple, int] = {}
    for i, words in rows.items():
        for k in range(len(words) - 12):
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, i), i)
    for row in passages.remove_repeated_passages(odd_docs).collect():
        i = row.doc_id if row.doc_id is not None else -1
        words, gone = rows[i], set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_different_windows_with_one_hash_are_told_apart():
    ids = np.arange(39)
    ids[26:] = ids[:13]
    found = passages.repeated_from_smaller(
        ids, np.zeros(39, dtype=np.uint64), np.array([0, 13, 26]), np.array([1, 2, 3])
    )
    assert found.tolist() == [False, False, True]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers; the card is a public test number.
    draw = random.Random(2)
    parts = ["a", "b@", "c.d", "@", "1", "256", ".", "-", " ", "+1", "4111111111111111", "é😀", "\x01", "\n", "_x@d.e", ")"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(0, 40))) for _ in range(2000)]
    texts += ["a" * 100_000, "1 " * 20_000, "a.b" * 9_000 + "@x.yy"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    plain = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: max(map(int, m.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    ]
    for row in found.collect():
        if len(row.text) == 100_000:
            assert row.found == []
            continue
        want = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern, check) in enumerate(plain)
            for m in re.finditer(pattern, row.text)
            if check(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        assert [tuple(s)[:4] for s in row.found if s.rank < 4] == sorted(want)


def test_context_decides_on_account_numbers_and_secrets(spark):
    # A public example account number and made-up secrets.
    secret = "a1b2c3d4e5f6a7b8c9d0e1f2a3b4"
    texts = ["IBAN GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33", f"token = {secret}", f"page {secret}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.found] for r in personal_data.find_personal_data(docs).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["secret"], 3: []}


def test_account_numbers_end_where_their_country_says(spark):
    # A public example account number and made-up words and numbers around it.
    account = "GB82 WEST 1234 5698 7654 32"
    texts = [f"IBAN {account}{after}" for after in (" Please pay", " BIC WESTGB22", " 2500 EUR", " GB82", ".")]
    texts.append(f"Ref AB12 IBAN {account} Thanks")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        assert [s.value for s in row.found if s.kind == "iban"] == [account], row.text


def test_a_word_before_a_list_counts_for_every_secret(spark):
    # Made-up secrets.
    secrets = [f"a1b2c3d4e5f6a7b8c9d0e1f2a3b{i}" for i in range(4)]
    texts = ["tokens: " + ", ".join(secrets), f"password {'x' * 30} {secrets[0]}", "pages: " + ", ".join(secrets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.found if s.kind == "secret"] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: secrets, 1: secrets[:1], 2: []}


def test_token_ids_equal_those_of_tiktoken_and_decode_to_the_text(odd_docs):
    ranks = byte_pairs.read_ranks()
    table = byte_pairs.merge_table(ranks)
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table.ranks, special_tokens={})
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(odd_docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_repetition_counts_match_plain_ones(odd_docs):
    for row in repetition.apply_repetition_rules(odd_docs).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_longest_repeats_match_plain_comparison():
    draw = np.random.default_rng(1)
    words, doc = draw.integers(0, 3, 120), np.repeat([0, 1, 2], 40)
    want = np.zeros(120, dtype=int)
    for i in range(120):
        for j in range(120):
            k = 0
            while i != j and max(i, j) + k < 120 and doc[i + k] == doc[j + k] == doc[i] == doc[j] and words[i + k] == words[j + k]:
                k += 1
            want[i] = max(want[i], k)
    assert repetition.longest_repeats(words, doc).tolist() == want.tolist()


def test_mixture_meets_targets_and_repeats_itself(spark, odd_docs):
    rows = [(i, "w " * (1 + i % 7), f"s{min(i % 9, 4)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix_sources(docs).collect()
    taken, targets = Counter(), {}
    for row in mixed:
        taken[row.source] += row.size * row.repeats
        targets[row.source] = row.target
        assert 0 <= row.repeats <= 3
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mixed))
    assert all(abs(taken[s] - target) <= 7 for s, target in targets.items())
    again = mixture.mix_sources(docs.repartition(5)).collect()
    assert {r.doc_id: r.repeats for r in again} == {r.doc_id: r.repeats for r in mixed}
    assert mixture.mix_sources(odd_docs).count() == odd_docs.count()


def test_near_copies_join_altered_texts_only(spark, odd_docs):
    draw = random.Random(4)
    rows, group = [], {}
    for i in range(40):
        words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
        for copy in range(i % 4 + 1):
            altered = list(words)
            for at in draw.sample(range(200), min(copy, 2)):
                altered[at] = f"other{copy}"
            group[len(rows)] = i
            rows.append((len(rows), " ".join(altered)))
    found = near_copies.mark_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    first = {g: min(d for d, other in group.items() if other == g) for g in group.values()}
    assert {r.doc_id: r.class_id for r in found} == {d: first[g] for d, g in group.items()}
    assert sorted(r.doc_id for r in found if r.kept) == sorted(first.values())
    odd = near_copies.mark_near_copies(odd_docs)
    assert odd.count() == odd_docs.count()
    assert odd.where("kept").count() <= odd_docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_near_copies_within_a_template_shared_by_thousands(spark):
    # Made-up pages: 170 common words and 30 own ones; the second of each pair takes over 16 to 20 of the first one's.
    template = [f"t{i}" for i in range(170)]
    rows, first = [], {}
    for i in range(2000):
        own = [f"own{i}x{j}" for j in range(30)]
        rows.append((i, " ".join(template[:90] + own + template[90:])))
        first[i] = i
        if i % 20 == 0:
            taken = 16 + i // 20 % 5
            own[taken:] = [f"new{i}x{j}" for j in range(taken, 30)]
            rows.append((10_000 + i, " ".join(template[:90] + own + template[90:])))
            first[10_000 + i] = i
    found = near_copies.mark_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == first


def auc(rows, label: str) -> float:
    good = np.array([r.score for r in rows if r[label] == 1])
    bad = np.array([r.score for r in rows if r[label] == 0])
    return float((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


def test_learned_models_hold_up_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    quality = line_quality.document_quality(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert auc(quality, "quality") > 0.97
    toxic = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert auc(toxic, "toxic") > 0.9
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    named = language.document_languages(spark, tables).where("held_out").join(docs, "doc_id")
    assert named.where("lang = lang_pred").count() > 0.98 * named.count()


def test_models_score_odd_rows(spark, odd_docs, data_root):
    field = line_quality.fit_field(["Good line.\nMore.", "#$% #$%", "Fine text.", "### ***"], [1, 0, 1, 0])
    scored = line_quality.score_quality(odd_docs, field).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    model = language.fit_languages(["the and of"] * 40 + ["der die und"] * 40, ["en"] * 40 + ["de"] * 40)
    named = language.identify_languages(odd_docs, model).collect()
    assert len(named) == odd_docs.count()
    assert all((r.lang_pred == "und") == (re.search(r"[^\W\d_]", r.text or "") is None) for r in named)


def test_pipeline_stages_return_the_given_columns(spark, odd_docs, data_root):
    import corpus_pipeline

    tables = f"{data_root}/sf0.001"
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, tables)
            assert kept.columns == docs.columns and kept.where("kept <> 'own'").count() == 0
        assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).where("not decodes").count() == 0


def test_a_short_texts_language_does_not_depend_on_the_next_row():
    draw = random.Random(5)
    texts = {"aa": "abcd", "bb": "wxyz"}
    known = [("".join(draw.choice(letters) for _ in range(40)), lang) for lang, letters in texts.items() for _ in range(40)]
    model = language.fit_languages([text for text, _ in known], [lang for _, lang in known])

    def chances(*rows):
        data = [row.encode() for row in rows]
        block = language.TextBlock(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]))
        return model.probabilities(block)[0].tolist()

    for text in ("a", "xy", "abc", "wxyz"):
        alone = pytest.approx(chances(text))
        assert chances(text, "wwww") == alone and chances(text, "", "a", "dddd") == alone


def test_every_language_is_learned(spark):
    rows = [(i, f"text {i}", "rare" if i % 400 == 3 else "usual") for i in range(2000)]
    drawn = language.training_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20).collect()
    counts = Counter(row.lang for row in drawn)
    assert len(drawn) == 20 and counts["rare"] >= 2


def test_documents_without_words_are_not_repeated_more_than_others(spark):
    rows = [(i, "w " * 50, "large") for i in range(100)] + [(100 + i, "w" if i % 2 else "", "small") for i in range(40)]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 5))
    assert mixed.agg(F.max("repeats")).first()[0] == 3


def test_encoding_can_decode_in_the_same_pass(odd_docs):
    ranks = byte_pairs.read_ranks()
    for row in byte_pairs.encode_texts(odd_docs, ranks, decoded_col="back").collect():
        assert bytes(row.back).decode() == (row.text or "")


def test_columns_named_like_working_ones_are_kept(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(i, words if i % 3 else f"own {i}", "s", f"id{i}", i, "t", 7) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id string, _size long, _text string, _row int")
    operators = (exact_copies.mark_copies, near_copies.mark_near_copies, passages.remove_repeated_passages, mixture.mix_sources)
    for operator in operators:
        assert sorted(operator(docs).select(docs.columns).collect()) == sorted(rows)
    renamed = docs.drop("_text").withColumnRenamed("text", "_text")
    assert exact_copies.mark_copies(renamed, text_col="_text").where("kept").count() == 5


def test_a_long_text_full_of_numbers_is_searched_in_seconds(spark):
    # Made-up numbers; a search that takes the square of their count would need minutes.
    texts = ["12 ab " * 170_000, "call +1 212 555 0199, " * 600]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    begun = time.monotonic()
    found = personal_data.find_personal_data(docs).selectExpr("doc_id", "size(found) n", "get(found, 300).start at").collect()
    assert time.monotonic() - begun < 60
    assert sorted((r.doc_id, r.n, r.at) for r in found) == [(0, 0, None), (1, 600, 300 * 22 + 5)]


def test_lines_are_learned_from_all_over_a_text():
    doc = np.repeat([0, 1, 2], [5, 24 * 7 + 3, 24 * 5_000])
    chosen, run, text = line_quality.line_runs(doc)
    assert np.bincount(text).tolist() == [1, 8, line_quality.TEXT_RUNS]
    assert chosen[:176].tolist() == list(range(176)) and chosen[-1] == len(doc) - 1
    assert np.bincount(run).max() == line_quality.RUN_LINES and (text[run] == doc[chosen]).all()


def test_personal_data_in_a_text_full_of_addresses(spark):
    # Invented addresses; their list is far longer than the runs in which a text is read.
    parts = [f"write to u{i}@mail.example, " for i in range(20_000)]
    found = personal_data.find_personal_data(spark.createDataFrame([(1, "".join(parts))], "doc_id long, text string"))
    starts = np.cumsum([0] + [len(part) for part in parts[:-1]]) + len("write to ")
    spans = found.select(F.inline("found")).select("start", "end", "score").collect()
    assert [span.start for span in spans] == starts.tolist()
    assert [span.end - span.start for span in spans] == [len(part) - len("write to , ") for part in parts]
    assert {span.score for span in spans} == {1.0}
