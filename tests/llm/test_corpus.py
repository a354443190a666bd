"""Corpus operators on small made-up texts, against plain Python versions of what they compute."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_near_duplicates
from spinlens.llm import imatch, token_files
from spinlens.llm.curriculum import mixed_documents, schedule
from spinlens.llm.imatch import compare_with_edits
from spinlens.llm.interpolated_lm import score_texts
from spinlens.llm.labelled_urls import labelled_urls
from spinlens.llm.packing import pack_documents
from spinlens.llm.pseudonyms import pseudonymise
from spinlens.llm.severity import grade_toxicity
from spinlens.llm.shingle_join import similar_documents
from spinlens.llm.target_ratio import judge_quality, text_statistics
from spinlens.llm.token_ids import WordTokenizer
from spinlens.llm.url_filter import judge_urls

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Random word sequences with copies, near copies, empty, NULL and one long text."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "a", "A", "a b", "x" * 9000]
    for size in (3, 9, 12, 40, 120, 4000):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(size)]
        for _ in range(5):
            changed = list(words)
            for _ in range(rng.randint(0, max(1, size // 40))):
                changed[rng.randrange(size)] = "new"
            texts.append(rng.choice(" \n").join(changed))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", f"s{k % 4}" if k % 5 else None, None) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[-1]], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, int(k % 3 > 0), int(k % 7 == 0)) for k in range(30)] + [(None, 1, 1), (3, None, None)], LABELS)


@pytest.mark.parametrize(("threshold", "size"), [(0.9, 3), (0.8, 5)])
def test_similar_documents_are_those_of_a_full_comparison(docs, threshold, size):
    sets = {}
    for row in docs.collect():
        words = (row.text or "").lower().split()
        sets[row.doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9:
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, threshold, size).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}


def test_near_copies_are_dropped_by_text_where_ids_are_shared(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    docs = spark.createDataFrame([(1, a), (2, a + " new"), (2, b), (3, c), (3, c + " new")], "doc_id bigint, text string")
    kept = [(r.doc_id, r.text.removesuffix(" new")) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept) == [(1, a), (2, b), (3, c)]


def test_coded_ids_are_read_one_by_one_and_in_ranges():
    rng = np.random.default_rng(0)
    for n in (0, 1, 512, 513, 3000):
        ids = (2.0 ** rng.uniform(0, 32, n)).astype(np.uint32)
        coded = token_files.CodedIds(token_files.encode_codes(ids))
        assert [coded[k] for k in range(n)] == ids.tolist()
        assert coded.range(n // 3, n).tolist() == ids[n // 3:].tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_once_give_the_ids_of_whole_texts(name):
    rng = random.Random(3)
    texts = ["".join(rng.choices("   　\n\tabÀé'st12.!中Σ", k=rng.randint(0, 50))) for _ in range(3000)]
    plain = Tokenizer.from_file(tokenizer_file(name))
    with open(tokenizer_file(name), encoding="utf-8") as file:
        ids, first = WordTokenizer(file.read()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]


def test_token_files_return_every_document(docs):
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    start, expected = 0, []
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    found = token_files.tokenized_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_token_file_segments_are_bounded_whatever_the_ids(spark, tmp_path):
    ids = [*range(40), 10**15, *[7] * 20, *[None] * 30]
    docs = spark.createDataFrame([(k, f"text {n}") for n, k in enumerate(ids)], "doc_id bigint, text string")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_files.write_token_files(docs, file.read(), f"{tmp_path}/segments", 2, segment_documents=8)
    segments = [r.doc_ids for r in spark.read.parquet(f"{tmp_path}/segments").orderBy("segment").collect()]
    assert max(map(len, segments)) <= 8
    assert [k for own in segments for k in own] == sorted(ids, key=lambda k: -1 if k is None else k)


def test_packed_sequences_are_full_and_without_gaps(docs):
    found = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    by = found.groupby("sequence_id").length
    assert (found.offset == by.cumsum() - found.length).all() and by.sum().max() <= 256
    assert by.ngroups <= -(-found.length.sum() // 256) * 1.05 + 1
    assert set(found.doc_id) == {r.doc_id for r in docs.collect()}


def test_language_model_prefers_seen_word_pairs_and_counts_tokens(docs):
    scores = score_texts(docs).toPandas()
    rows = docs.collect()
    words = {r.doc_id: len((r.text or "").split()) + 1 for r in rows}
    assert all(words[r.doc_id] == r.n_tokens for r in scores.itertuples())
    trained = sum(words[r.doc_id] for r in rows if zlib.crc32(str(r.doc_id).encode()) % 10)
    assert set(scores.train_tokens) == {trained}
    assert scores.score.sum() > scores.base_score.sum() and (scores.score < 0).all()


def test_held_out_documents_do_not_shape_the_language_model(spark):
    rng = random.Random(7)
    rows = [(k, " ".join(rng.choices("abcdefgh", k=60))) for k in range(200)]
    held = {k for k, _ in rows if zlib.crc32(str(k).encode()) % 10 == 0}
    changed = [(k, "a b " * 30 if k in held else text) for k, text in rows]
    before, after = ({r.doc_id: r.score for r in score_texts(spark.createDataFrame(x, "doc_id bigint, text string")).collect()}
                     for x in (rows, changed))
    assert held and all(after[k] == pytest.approx(before[k], rel=1e-9) for k in before.keys() - held)


def test_text_statistics_match_plain_counts():
    texts = [*made_up_texts(2), "é é é é", "a b\na b\n\n a b\n", "x#$ y|z <p>"]
    found = text_statistics(pa.array(texts))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        assert [found[c][k] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_quality_and_toxicity_follow_their_labels(spark):
    rng = random.Random(5)

    def text(*extra: str) -> str:
        words = rng.choices("the of and to in that it with as for was on are by".split(), k=80) + [x for x in extra for _ in range(4)]
        rng.shuffle(words)
        return " ".join(words)

    kinds = [((), 1, 0), (("vile", "awful"), 1, 1), (("$$$###%%%", "&&&***"), 0, 0)]
    rows = [(k, text(*kinds[k % 3][0]) + f" n{k}", "en", "s", 0) for k in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, kinds[k % 3][1], kinds[k % 3][2]) for k in range(150)], LABELS)
    toxic = {r.doc_id for r in grade_toxicity(docs, labels).where("toxic").collect()}
    assert toxic == {k for k in range(300) if k % 3 == 1}
    kept = {r.doc_id for r in judge_quality(docs, labels, margin=0.2).where("kept").collect()}
    assert {k for k in range(300) if k % 3 == 0} <= kept and not any(k % 3 == 2 for k in kept)


def test_quality_learns_from_every_trusted_document(spark):
    # More trusted documents than fit into a sample; their texts are made-up numbers.
    number = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: (F.abs(F.xxhash64("id", k)) % 1000).cast("string"))
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", number).alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    # If all documents are trusted, trusted text and the whole corpus are the same.
    assert judge_quality(docs, labels).where("target_score <> 0").count() == 0
    found = judge_quality(docs, labels.where("doc_id % 12 > 0"), lost_trusted=0.01, margin=0.0).where("not base_failed").collect()
    assert len(found) == 24_000
    reached = sorted(r.target_score for r in found if r.doc_id % 12)
    assert all(r.kept == (r.target_score >= reached[220]) for r in found)


def test_pseudonyms_keep_format_and_links(spark):
    # Invented contact data for this test.
    texts = ["Ask jo.7@mail.example, +1 (017) 555-7713, 4111111111111111.", "4111 1111 1111 1111 on 2024-02-29 from 10.1.2.3",
             "v2.0 1234567890123456 999.1.1.1 2024-02-31", None, ""]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id int, text string, n_personal int")
    a, b, same, nothing, empty = (r.text for r in pseudonymise(docs, "key").orderBy("doc_id").collect())
    assert (same, nothing, empty) == (texts[2], None, "")
    shape = re.compile(r"Ask [a-z]{2}\.\d@mail\.example, \+1 \(\d{3}\) \d{3}-\d{4}, (\d{16})\.")
    card = shape.fullmatch(a)[1]
    assert card != "4111111111111111" and b.startswith(" ".join(card[k:k + 4] for k in range(0, 16, 4)))
    digits = [int(c) for c in reversed(card)]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert "2024-02-29" not in b and "10.1.2.3" not in b


def test_mix_meets_targets(docs):
    rows = schedule(docs).select("doc_id", "source", "size", "source_size", "target", "taken").toPandas()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.taken - by.target).max() <= 1 and (rows.taken <= 3 * rows["size"]).all()
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6 * by["size"].sum() and (by.target <= 3 * by["size"] + 1e-6).all()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    text, expected = {r.doc_id: r.text for r in docs.collect()}, collections.Counter()
    for r in rows[rows["size"] > 0].itertuples():
        expected[r.doc_id, text[r.doc_id]] += r.taken // r.size + (2 * (r.taken % r.size) >= r.size)
    assert (rows.taken % rows["size"].clip(lower=1)).any()
    assert collections.Counter((r.doc_id, r.text) for r in mixed.collect()) == +expected


def test_equal_texts_have_equal_fingerprints(docs):
    found = compare_with_edits(docs).toPandas()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert found.groupby(found.doc_id.map(text)).fingerprint.nunique().max() == 1
    assert all(len(text[r.doc_id]) == r.n_chars for r in found.itertuples())
    long = found[found.n_chars > 500]
    assert (long.near_edited > 0).mean() > 0.8 and found.near_next.between(0, 1).all()


def test_longest_url_rule_wins(spark):
    pages = spark.createDataFrame([(1, "http://A.example.net/en/1?q"), (2, "https://b.net/x"), (3, "http://casino.example/x"),
                                   (4, None), (5, "no scheme"), (6, "http://news.example/x#y")], "page_id int, url string")
    labelled = spark.createDataFrame([("http://casino-x.example/", 1), ("http://m.casino.example/", 1), ("http://news-a.example/", 0),
                                      ("http://m.news.example/", 0)], "url string, blocked int")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labelled, rules).collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[2] == ("b.net", "/x", "net/", "block")
    assert found[3][2:] == (None, "block") and found[6][2:] == (None, "allow") and found[4][:3] == found[5][:3] == ("", "", None)


def test_urls_are_split_and_judged_as_by_plain_rules(spark):
    rng = random.Random(9)
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    # Odd URLs: NULL, no scheme, two schemes, no path, a port, capitals, line breaks, one of 100,000 characters.
    urls = [None, "", "x", "http://", "//a.net/", "a://b.Org/fr/x?u=://c", "http://NET", "http://net?x", "http://a.example.net:80/en/",
            "http://example.com/de", "http://myexample.com/de/", "http://a\n.org/fr/\n#", "http://long.example/" + "ab" * 50_000]
    urls += [f"http://{rng.choice(['', 'a.', 'b-'])}{rng.choice(['example.net', 'example.com', 'x.org', 'net'])}{rng.choice(['/en/', '/de/', '/fr/', '?', '#'])}{k}" for k in range(100)]

    def expected(url: str | None) -> tuple:
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else None

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    for r in judge_urls(pages, labelled_urls(spark), rules).collect():
        host, path, rule, verdict = expected(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if rule else ["allow", "block"])
    assert judge_urls(pages.limit(0), labelled_urls(spark), rules).count() == 0
    unlabelled = judge_urls(pages, labelled_urls(spark).limit(0), rules).where("rule is null").select("verdict", "block_probability").distinct()
    assert [tuple(r) for r in unlabelled.collect()] == [("allow", 0.0)]


def test_classifier_knows_kinds_of_hosts_it_has_not_seen(spark):
    pages = spark.createDataFrame([(1, "http://casino-gold.example.org/de/7"), (2, "https://adult-films.example/en/1"), (3, "http://pills-now.example/"),
                                   (11, "https://blog.fishing.example.org/en/7"), (12, "http://history.example/wiki/Glass"), (13, "http://www.thonth.example.com/en/881")],
                                  "page_id int, url string")
    assert {r.page_id for r in judge_urls(pages, labelled_urls(spark), []).where("verdict = 'block'").collect()} == {1, 2, 3}


def test_extra_columns_pass_through_every_stage(spark, tmp_path):
    names = ["start", "rank", "weight", "position", "copy", "words_before", "of", "size", "target", "taken", "text_hash", "toxic", "positions",
             "expected_severity", "n_personal", "class", "node", "set_aside", "a.b"]
    rows = [(k, f"text {k} " + " ".join(f"w{k}x{j}" for j in range(20)), "s", *(f"{c}{k}" for c in names)) for k in range(6)]
    docs = spark.createDataFrame([*rows, (None, None, None, *names)], ["doc_id", "text", "source", *names])
    spark.createDataFrame([(1, 0, 0)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        found = {tuple(r) for r in kept.collect()}
        assert found <= {tuple(r) for r in docs.collect()} and len(found) >= 5, name


@pytest.mark.parametrize("spread", ["dense", "clustered", "repeated"])
def test_fingerprints_compare_each_document_with_the_next(spark, monkeypatch, spread):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["ab", "cé", "中d", "e", "f\n", "gh"], k=rng.randint(0, 40))) for _ in range(60)]
    ids = {"dense": range(60), "clustered": [*range(50), *(10**15 + k * k for k in range(10))], "repeated": [k // 20 for k in range(60)]}[spread]
    rows = [*zip(ids, texts), (None, "no id"), (-5, None)]
    real = imatch.range_bounds
    monkeypatch.setattr(imatch, "range_bounds", lambda docs: real(docs, 7))
    found = compare_with_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    # In descending order of ids, the row without one last, and then from the start again.
    ordered = sorted(((k, t or "") for k, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    expected = collections.Counter()
    for (k, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        tail = len(text) // 3
        expected[k, len(text), hashlib.sha256((text[:len(text) - tail] + following[:tail]).encode()).hexdigest()] += 1
    assert collections.Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected


@pytest.mark.parametrize("operator", [similar_documents, score_texts, compare_with_edits, mixed_documents, lambda d: pseudonymise(d, "k"),
                                      lambda d: pack_documents(d, tokenizer_file("word_bpe_49k.json")),
                                      lambda d: token_files.tokenized_documents(d, tokenizer_file("byte_bpe_50k.json"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_empty_documents_or_labels_are_judged(spark, docs, labels):
    none, unlabelled = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert judge_quality(none, labels).count() == grade_toxicity(none, labels).count() == 0
    assert judge_quality(docs, unlabelled).count() == grade_toxicity(docs, unlabelled).count() == docs.count()
