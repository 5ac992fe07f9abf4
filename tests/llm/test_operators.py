"""Every training-text operator on odd rows, on an empty table, and on cases worked out by hand."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import benchmark, fingerprints, mixing, near_duplicates, quality, repeats, secrets, token_counts, token_files, url_rules
from tessera.llm.encoding import TokenizerModel
from tessera.llm.store import excerpt
from tests.llm.conftest import made_up_text


@pytest.fixture(scope="module")
def model():
    """A byte-level tokenizer without merges: one id for every byte."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    made = Tokenizer(models.BPE(vocab={c: k for k, c in enumerate(alphabet)}, merges=[]))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return TokenizerModel(json.dumps(json.loads(made.to_str())))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprints_find_what_changed(spark, odd_docs, no_docs):
    pairs = spark.createDataFrame([(1, "One. Two. Three.", "One. 2. Three."), (2, None, ""), (3, "a\n" * 500, "b")], "doc_id long, old string, new string")
    found = by_id(fingerprints.passage_differences(pairs, "old", "new", ["doc_id"]))
    assert [(len(found[k]["removed"]), len(found[k]["added"])) for k in (1, 2, 3)] == [(1, 1), (0, 0), (1, 1)]
    many = spark.createDataFrame([(1, ".".join(map(str, range(900))), ".".join(map(str, range(300, 1200))))], "doc_id long, old string, new string")
    apart = by_id(fingerprints.passage_differences(many, "old", "new", ["doc_id"]))[1]
    assert (len(apart["removed"]), len(apart["added"])) == (300, 300)
    rows = odd_docs.withColumn("other", F.col("text"))
    for docs, count in ((rows, 11), (no_docs.withColumn("other", F.col("text")), 0)):
        got = fingerprints.fingerprint_texts(docs, {"mark": "text"}, {"alike": ("text", "other")}, ["doc_id"]).collect()
        assert len(got) == count and all(r["alike"] == 1 for r in got)


def test_stored_fingerprints_can_be_subtracted(spark):
    words = [f"w{k}" for k in range(400)]
    rows = [(1, ". ".join(words), ". ".join(["new", *words[3:]])), (2, "a. b", "a. b"), (3, ". ".join(words), "x"), (4, None, "a")]
    texts = spark.createDataFrame(rows, "doc_id long, old string, new string")
    stored = fingerprints.fingerprint_texts(texts, {"a": "old", "b": "new"}, {}, ["doc_id"], cells=8)
    found = by_id(fingerprints.fingerprint_differences(stored, "a", "b", ["doc_id"]))
    exact = by_id(fingerprints.passage_differences(texts, "old", "new", ["doc_id"]))
    for k, sizes in ((1, (3, 1)), (2, (0, 0)), (4, (0, 1))):
        assert (len(found[k]["removed"]), len(found[k]["added"])) == sizes
        assert all(found[k][side] == sorted(exact[k][side]) for side in ("removed", "added"))
    assert found[3]["removed"] is None and found[3]["added"] is None  # 401 differences are too many for 24 cells
    other = fingerprints.fingerprint_texts(texts, {"c": "new"}, {}, ["doc_id"]).join(stored, "doc_id")
    odd = other.withColumn("a", F.when(F.col("doc_id") > 1, F.col("a")))
    assert all(r["removed"] is None for r in fingerprints.fingerprint_differences(odd, "a", "c", ["doc_id"]).collect())


def test_texts_without_punctuation_that_keep_half_are_alike(spark):
    text, other = made_up_text(1, 2000), made_up_text(2, 2000)
    pairs = [(1, text, text[:len(text) // 2] + other[:len(text) // 2]), (2, text, other), (3, text, "x" + text)]
    rows = spark.createDataFrame(pairs, "doc_id long, old string, new string")
    got = by_id(fingerprints.fingerprint_texts(rows, {}, {"alike": ("old", "new")}, ["doc_id"]))
    assert 0.2 < got[1]["alike"] < 0.5 and got[2]["alike"] < 0.05 and got[3]["alike"] > 0.95


def test_mix_meets_its_targets(odd_docs, no_docs):
    got = mixing.mix_sources(odd_docs).collect()
    assert len(got) == 11 and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    assert mixing.mix_sources(no_docs).count() == 0
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == pytest.approx(sum(r["taken"] for r in got), rel=0.01)


def test_mix_follows_the_schedule(spark, monkeypatch):
    # Columns named like the operator's own must come through.
    rows = [(k, made_up_text(k, 60), "abc"[k % 3], "x", -k) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slots string, size long")
    mixed = [tuple(r) for r in mixing.mix_documents(docs).collect()]
    whole = {row[0]: row for row in rows}
    assert all(row == whole[row[0]] for row in mixed if len(row[1].split(" ")) == 60)
    for at in range(0, len(mixed) - 200, 50):
        words = {s: sum(len(r[1].split(" ")) for r in mixed[at:at + 200] if r[2] == s) for s in "abc"}
        for source, share in zip("abc", (1 / 6, 2 / 6, 3 / 6)):
            assert abs(words[source] / sum(words.values()) - share) < 0.06
    monkeypatch.setattr(mixing, "GOLDEN", 0.7320508075688772)
    other = [tuple(r) for r in mixing.mix_documents(docs).collect()]
    assert sorted(other) == sorted(mixed) and other != mixed


def test_url_rules_confirm_and_rank(spark):
    rules = spark.createDataFrame([("a.org", "/x/", "block"), ("a.org", "/x/yes", "allow"), ("org", "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.org/x/yes1", "http://b.a.org/x/no?q=/x/yes", "http://ba.org/x/", "http://a.org", "a.org/x/", None, ""]
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got == {urls[0]: ("a.org/x/yes", "allow"), urls[1]: ("a.org/x/", "block"), urls[2]: ("org/", "block"),
                   urls[3]: (None, "allow"), urls[4]: (None, "allow"), None: (None, "allow"), "": (None, "allow")}


def test_token_counts_are_cached(spark, odd_docs, no_docs, model, tmp_path):
    cache = str(tmp_path / "cache")
    assert token_counts.count_tokens(no_docs, model, cache).count() == 0
    got = token_counts.count_tokens(odd_docs, model, cache).collect()
    assert len(got) == 11 and all(r["n_tokens"] == r["n_bytes"] for r in got)
    stored = spark.read.parquet(cache).count()
    assert stored == odd_docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    token_counts.count_tokens(odd_docs, model, cache).collect()
    assert spark.read.parquet(cache).count() == stored


def test_token_files_round_trip(spark, odd_docs, no_docs, model, tmp_path):
    path = token_files.write_token_files(odd_docs, model, str(tmp_path / "tokens"), end_id=300)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in got]
    assert ids == [None, *range(1, 10), 9]
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    at = 0
    for row in got:
        assert row["start"] == at and bytes(row["ids"]) == model.encode([texts[row["doc_id"]]])[0] + np.array([300], "<u4").tobytes()
        at += row["n_tokens"]
    assert [r["n_tokens"] for r in token_files.read_document(spark, path, 7).collect()] == [8]
    empty = token_files.write_token_files(no_docs, model, str(tmp_path / "none"), end_id=300)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_near_duplicates_on_odd_rows(odd_docs, no_docs):
    got = by_id(near_duplicates.near_duplicate_groups(odd_docs))
    assert {k: r["component_id"] for k, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, None: None}
    assert (got[4]["n_shingles"], got[7]["n_shingles"]) == (0, 1)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_near_duplicates_link_every_edited_copy(spark):
    words = made_up_text(5, 300).split(" ")
    rows = []
    for k in range(120):  # each has its own edits, so few copies resemble each other as much as the original
        own = list(words)
        for j in range(k % 6):
            own[(37 * k + 53 * j) % 300] = f"edit{k}x{j}"
        rows.append((k, " ".join(own)))
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    shingles = {k: {tuple(t.split(" ")[i:i + 5]) for i in range(296)} for k, t in rows}
    alike = [k for k in shingles if len(shingles[0] & shingles[k]) >= 0.8 * len(shingles[0] | shingles[k])]
    assert len(alike) == 120 and {r["component_id"] for r in got.values()} == {0}


def test_long_texts_below_the_limit_are_told_apart():
    words = made_up_text(6, 3000).split(" ")
    texts = []
    for k in range(15):  # each replaces its own words, so that two of them share about four fifths of their shingles
        own = list(words)
        for j in range(40):
            own[75 * j + 5 * k] = f"edit{k}x{j}"
        texts.append(" ".join(own))
    texts.append(texts[0] + " end")
    sets = near_duplicates.ShingleSets(pa.array(texts), 4)
    n = len(texts)
    group = pa.record_batch({"group": pa.array([1] * n), "node": pa.array(range(n)), "component": pa.array(range(n)),
                             "size": pa.array(sets.size), "bits": pa.array(sets.bit_sketches(85), pa.binary())})
    found = [tuple(r.values()) for b in near_duplicates._within_reach(85)(iter([group])) for r in b.to_pylist()]
    assert found == [(0, 15)]


def test_benchmark_passages(spark, odd_docs, no_docs):
    passage = " ".join(made_up_text(3, 40).split(" ")[5:18])
    items = spark.createDataFrame([(1, passage.upper().replace("É", "é")), (2, "one, TWO"), (3, None), (4, "")], "item_id long, text string")
    got = by_id(benchmark.find_test_passages(odd_docs, items))
    assert (got[9]["starts"], got[9]["ends"], got[9]["items"]) == ([5], [18], ["1"])
    assert (got[7]["starts"], got[7]["ends"], got[7]["items"]) == ([0], [2], ["2"])
    assert got[1]["items"] == got[4]["items"] == [] and got[4]["n_words"] == 0
    assert benchmark.find_test_passages(no_docs, items).count() == 0
    assert all(not r["items"] for r in benchmark.find_test_passages(odd_docs, items.limit(0)).collect())
    cleaned = by_id(benchmark.without_test_passages(odd_docs, items))
    assert passage not in cleaned[9]["text"] and len(cleaned[9]["text"].split()) == 27 and cleaned[1]["text"] == by_id(odd_docs)[1]["text"]


def test_benchmark_blocks_give_one_result(odd_docs, spark, monkeypatch):
    items = spark.createDataFrame([(k, " ".join(made_up_text(3, 40).split(" ")[k:k + 12])) for k in range(0, 28, 3)], "item_id long, text string")
    whole = sorted(map(str, benchmark.find_test_passages(odd_docs, items).collect()))
    cut = sorted(map(str, benchmark.without_test_passages(odd_docs, items).collect()))
    monkeypatch.setattr(benchmark, "ITEM_BYTES", 150)
    assert sorted(map(str, benchmark.find_test_passages(odd_docs, items).collect())) == whole
    assert sorted(map(str, benchmark.without_test_passages(odd_docs, items).collect())) == cut


def test_only_documents_that_a_cut_leaves_blank_go(spark, monkeypatch):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "load", lambda *args: items)
    rows = [(1, None, 0), (2, " \n", 2), (3, "One two three", 13), (4, "left one two three", 18)]
    got = corpus_pipeline.cut_test_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert sorted(map(tuple, got.collect())) == [(1, None, 0), (2, " \n", 2), (4, "left ", 5)]


def test_quality_separates_made_up_styles(spark, odd_docs, no_docs):
    rows = [(k, made_up_text(k, 80) if k % 2 else made_up_text(k, 80).replace(" ", " ### ").upper(), k % 2) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    fitted = quality.train_quality_model(docs.filter("doc_id < 300"), docs)
    held = fitted.score(docs.filter("doc_id >= 300")).collect()
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in held)
    odd = fitted.score(odd_docs).collect()
    assert len(odd) == 11 and all(0 <= r["score"] <= 1 for r in odd)
    assert fitted.score(no_docs).count() == 0
    unlabelled = quality.train_quality_model(docs, docs.limit(0))
    assert unlabelled.score_texts([None, "x"]).tolist() == [0.5, 0.5]


def test_quality_learns_from_long_texts_alone(spark):
    rng = random.Random(8)
    # Made-up styles: sentences against lists of numbers, each text longer than a training excerpt.
    styles = {1: ["the old bridge was closed", "people walked along the river", "it rained all morning"],
              0: ["buy 4 get 1", "price 99 click", "win 1000 now"]}
    rows = [(k, ". ".join(rng.choice(styles[k % 2]) for _ in range(1300)), k % 2) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    assert min(len(text) for _, text, _ in rows) > 14_000
    fitted = quality.train_quality_model(docs.filter("doc_id < 60").withColumn("text", F.concat("text", "text")), docs)
    held = fitted.score(docs.filter("doc_id >= 60")).collect()
    assert all((r["score"] > 0.6) == bool(r["quality"]) for r in held)


def test_excerpts_cover_a_text(spark):
    text = "".join(chr(0x4E00 + k) for k in range(1000))
    rows = spark.createDataFrame([(text,), (text[:80],), ("",), (None,)], "text string")
    found = [r[0] for r in rows.select(excerpt(F.col("text"), 80)).collect()]
    assert found[1:] == [text[:80], "", None] and len(found[0]) == 80
    assert found[0].startswith(text[:10]) and found[0].endswith(text[-10:]) and text[424:434] in found[0]


def test_url_rules_of_very_long_urls(spark):
    rules = spark.createDataFrame([("a.org", "/s/s/", "block"), ("org", "/", "allow")], "host string, path string, verdict string")
    long_path, long_host = "http://a.org/" + "s/" * 100_000, "http://" + "a." * 100_000 + "org/s/s/"
    judged = url_rules.judge_urls(spark.createDataFrame([(long_path,), (long_host,), (long_path,)], "url string"), rules)
    assert sorted(tuple(r) for r in judged.select(F.length("url"), "rule").collect()) == [(200_013, "a.org/s/s/"), (200_015, "a.org/s/s/")]
    none = url_rules.judge_urls(spark.createDataFrame([("http://a.org/x",)], "url string"), rules.limit(0))
    assert [(r["rule"], r["verdict"]) for r in none.collect()] == [(None, "allow")]


def test_secrets_of_a_text_with_very_many(spark):
    # Made-up hexadecimal runs and short assignments, which are matched but not reported.
    text = "é 0123456789abcdef token=x " * 100_000
    rows = [(1, text), (1, text), (1, "0123456789abcdef"), (None, "0123456789abcdef")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(27 * i + 2, secrets.KINDS.index(secrets.HEX), 27 * i + 18) for i in range(100_000)]
    spans = sorted(([tuple(s) for s in r["spans"]] for r in found), key=len)
    assert spans == [[(0, 2, 16)], [(0, 2, 16)], expected, expected]


def test_secrets_link_weak_parts(spark, odd_docs, no_docs):
    # Invented credentials: none of them belongs to an account.
    weak, key = "aB3" * 13 + "x", "ASIAABCDEFGHIJ12"
    rows = [(1, f"é id {key} key {weak} at https://api.example.com"), (2, f"only {weak}"), (3, f"{key} {'.' * 900} {weak} https://h.example"),
            (4, 'token="short" password: "0123456789abcdef"'), (5, None), (6, f"{key} {'.' * 900} {weak}"),
            (7, f"aws_access_key_id = {key}\naws_secret_access_key = {weak}"), (8, f"{key} at 10.0.0.1")]
    got = {r["doc_id"]: r["s"] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
           .select("doc_id", secrets.listed(F.col("spans")).alias("s")).collect()}
    assert got == {1: "key_id:5:21,secret:26:66,endpoint:70:93", 2: "", 3: "secret:918:958,endpoint:959:976", 4: "assign:14:41,hex:25:41", 5: "",
                   6: "", 7: "key_id:20:36,secret:61:101", 8: "key_id:0:16,endpoint:20:28"}
    assert secrets.find_secrets(odd_docs).count() == 11 and secrets.find_secrets(no_docs).count() == 0


def test_repeats_keep_the_first_document(odd_docs, no_docs):
    got = by_id(repeats.remove_repeats(odd_docs))
    assert [got[k]["n_removed"] for k in (1, 2, 3, 4, 9)] == [0, 60, 59, 0, 0]
    assert (got[3]["kept"], got[2]["kept"], got[1]["n_words"], got[4]["n_words"]) == ("changed", "", 60, 0)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_repeats_across_slices_and_buckets(spark):
    shared = made_up_text(7, 50)
    docs = spark.createDataFrame([(k, f"{made_up_text(100 + k, 20)} left{k} {shared} right{k} {made_up_text(200 + k, 20)}") for k in range(40)], "doc_id long, text string")
    got = by_id(repeats.remove_repeats(docs.repartition(8)))
    assert {k: r["n_removed"] for k, r in got.items()} == {k: 50 * (k > 0) for k in range(40)}


def test_a_common_short_line_is_dealt_to_many_buckets(spark, monkeypatch):
    shared = made_up_text(7, 50)
    texts = [f"{made_up_text(100 + k, 20)} all rights are reserved {made_up_text(300 + k, 20)} {shared if k % 2 else k}" for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    whole = sorted(map(str, repeats.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "FREQUENT", 64)
    frequent = repeats._frequent_minimisers(docs)
    part = pa.record_batch({"doc_id": pa.array(range(200)), "version": pa.array(range(200)), "text": pa.array(texts)})

    def most_documents(frequent):
        """The most documents with unsettled windows in one bucket."""
        sent = next(repeats._packer(1 << 40, 13, frequent)(iter([part]))).to_pylist()
        opened = [zstandard.ZstdDecompressor().decompress(r["spans"]) for r in sent if r["packed"] is not None]
        return max(len(set(np.frombuffer(x, repeats._SPAN)["doc_id"].tolist())) for x in opened)

    assert most_documents(frequent[:0]) > 100 and most_documents(frequent) < 20
    assert sorted(map(str, repeats.remove_repeats(docs).collect())) == whole
    every = np.unique(repeats.window_hashes(repeats.split_words(part.column("text")).hashes(), 3))
    monkeypatch.setattr(repeats, "_frequent_minimisers", lambda docs: every)
    assert sorted(map(str, repeats.remove_repeats(docs).collect())) == whole
