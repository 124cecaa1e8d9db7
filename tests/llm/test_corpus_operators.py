"""Operators for text corpora against brute force, round trips and held-out labels."""

import gzip
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from questlog.llm import (archives, exact_dedup, fingerprint, near_duplicates, packing, pieces, quality, tokens,
                          toxicity, url_filter, wavelet)
from questlog.llm.common import SCORED_ROWS, new_folder, rows_scoring
from questlog.operators.likely import likely_rows

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]


def sentence(number: int, size: int) -> str:
    """Made-up text for the tests."""
    return " ".join(random.Random(number).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, empty, blank and very long texts, copies, near copies, a clashing column."""
    base = sentence(1, 80)
    texts = [None, "", "  \n", base, base, base + " end", base.upper(), sentence(2, 30_000), "one two", "one two",
             *(sentence(3, 60) + f" {k}" for k in range(12)), *(sentence(k, 40) for k in range(10, 40)),
             "\u2581 mark  é\U0001f600\t\r\n x "]
    rows = [(k * 7 - 5, text, "same", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, root int")


def text_of(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_exact_duplicates_match_grouping(docs):
    texts = text_of(docs)
    groups = Counter(texts.values())
    largest = {text: max(k for k, own in texts.items() if own == text) for text in groups}
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (largest[text], groups[text], largest[text] == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_digests_without_copies_are_indexed_and_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "GROUP_ROWS", 50)
    sizes = []

    def seen(rows, purpose):
        if purpose == "digest-history":
            sizes.append(rows.count())
        return rows
    monkeypatch.setattr(exact_dedup, "written", seen)
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    groups = exact_dedup.exact_duplicates(docs)
    assert sizes == [1000] and groups.where("kept and group_size = 1").count() == 1000
    digests = exact_dedup.text_digests(docs)
    rows, _ = exact_dedup.deal(digests, exact_dedup.digest_history(digests))
    assert rows.groupBy("bucket", "salt").count().agg(F.max("count")).first()[0] < 100


def test_similar_documents_match_all_pairs(docs, monkeypatch):
    texts = text_of(docs)
    sets = {}
    for key, text in texts.items():
        words = text.lower().split()
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {key: low if value == high else value for key, value in root.items()}
    for block in (near_duplicates.BLOCK_DOCS, 3):
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
        rows = near_duplicates.similar_documents(docs).collect()
        assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {
            key: (len(sets[key]), root[key]) for key in texts}


def test_chained_documents_are_compared_by_key(spark, monkeypatch):
    """Texts made up for the test: each shares a passage with the next, and only the last two are similar."""
    passages = [" ".join(f"w{k}x{n}" for n in range(30)) for k in range(201)]
    texts = [f"{a} {b}" for a, b in zip(passages, passages[1:], strict=False)]
    texts.append(texts[-1] + " more")
    largest, within = [], near_duplicates._within_counts

    def seen(candidates):
        largest.append(candidates.agg(F.max("members")).first()[0])
        return within(candidates)
    monkeypatch.setattr(near_duplicates, "_within_counts", seen)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 20)
    rows = near_duplicates.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in rows} == {k: min(k, 199) for k in range(201)}
    assert largest[0] <= 20


def test_piece_states_hold_all_pieces_that_end_there():
    coder = pieces.PieceCoder(tokens.tokenizer_file("piece_bpe_32k.model"))
    text, state = "thethering \u4e00\U0010fffe tionthe", coder.start
    for end, char in enumerate(text, 1):
        state, expected = coder.follow(state, char), []
        for at in range(end):
            node = coder.trie
            for step in text[at:end]:
                node = node.get(step, {})
            if "" in node:
                expected.append((end - at, *node[""]))
        assert state.pieces == expected


def test_token_files_hold_the_tokens(spark, docs):
    texts, folder, path = text_of(docs), new_folder(spark, "tokens"), tokens.tokenizer_file("byte_bpe_50k.json")
    wavelet.write_tokens(docs, folder, path, shard_tokens=100)
    tokenizer, start = tokens.encoder(path).tokenizer, 0
    for row in wavelet.read_documents(spark, folder).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_shard_answers_like_a_list():
    values = np.random.default_rng(0).zipf(1.4, 5000) % 300
    shard = wavelet.Shard(wavelet.pack_shard(0, 0, [1], [len(values)], values))
    assert (shard.tokens() == values).all() and shard.token(77) == values[77]
    for token in (1, 5, 299, 100_000):
        assert shard.count(token) == (values == token).sum()
    assert shard.occurrence(1, 9) == np.flatnonzero(values == 1)[9]


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack(packing.token_pieces(docs, tokens.tokenizer_file("word_bpe_49k.json")).drop("ids")).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 2048
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 2048)
    assert set(rows.doc_id) == set(text_of(docs))


def test_pieces_have_the_best_score_and_decode(spark, docs):
    path = tokens.tokenizer_file("piece_bpe_32k.model")
    texts, coder = text_of(docs), pieces.coder(path)
    for row in pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect():
        assert row.text == texts[row.doc_id]
    scores = {}
    stack = [("", coder.trie)]
    while stack:
        prefix, node = stack.pop()
        for char, below in node.items():
            if char:
                stack.append((prefix + char, below))
            else:
                scores[prefix] = below

    def best(word):
        return max((scores[word[:k]][0] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores),
                   default=0.0 if not word else -1e12)
    own = {k: score for score, k in scores.values()}
    for word in ("banana", "straight", "tests", "wordings"):
        ids, = coder.encode([word])
        assert sum(own[k] for k in ids) == pytest.approx(best("\u2581" + word))


def test_fingerprints_estimate_weighted_similarity(spark, docs):
    def terms(text):
        words = [word for word in text.split(" ") if word]
        return Counter(tuple(words[k:k + 5]) for k in range(len(words)))
    rows = []
    for k in range(40):
        one = sentence(k, 400)
        words = one.split(" ")
        other = " ".join([*words[:10 * k], *sentence(k + 1000, 400 - 10 * k).split(" "), *words[:5 * k]])
        a, b = terms(one), terms(other)
        rows.append((one, other, sum((a & b).values()) / sum((a | b).values())))
    near = fingerprint.likeness(fingerprint.fingerprint(F.col("a")), fingerprint.fingerprint(F.col("b")))
    result = spark.createDataFrame(rows, "a string, b string, truth double").select("truth", near.alias("near")).toPandas()
    assert (result.near - result.truth).abs().mean() < 0.06
    texts = text_of(docs)
    ids = sorted(texts, reverse=True)
    for row in fingerprint.fingerprints(docs, 4).collect():
        text, after = texts[row.doc_id], texts[ids[(ids.index(row.doc_id) + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_fingerprints_weigh_repeated_phrases(spark):
    def terms(text):
        words = text.split(" ")
        return Counter(tuple(words[k:k + 5]) for k in range(len(words)))
    rows = []
    for k in range(40):
        # Made-up texts that share a phrase, repeated up to 120 times, and little else.
        phrase = sentence(k, 1 + k % 3)
        one, other = (" ".join([*[phrase] * times, sentence(seed, 150)])
                      for times, seed in ((40 + 2 * k, k + 100), (120, k + 200)))
        a, b = terms(one), terms(other)
        rows.append((one, other, sum((a & b).values()) / sum((a | b).values())))
    near = fingerprint.likeness(fingerprint.fingerprint(F.col("a")), fingerprint.fingerprint(F.col("b")))
    result = spark.createDataFrame(rows, "a string, b string, truth double").select("truth", near.alias("near")).toPandas()
    assert result.truth.min() > 0.05 and result.truth.max() > 0.3
    assert abs((result.near - result.truth).mean()) < 0.02
    assert (result.near - result.truth).abs().max() < 0.15


def test_url_rules_and_templates(spark):
    urls = ["HTTP://A.Example.com/en/1?x", "https://www.example.com/en/2#a", "x://b.net/es/9", "none", None, "x://", "x://c.org?q",
            *(f"http://h{k % 3}.net/fr/{k}" for k in range(30)), *(f"http://h{k % 3}.org/fr/{k}" for k in range(9))]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[:3]] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("b.net", "/es/9", "net/es/", "block")]
    assert [(r.host, r.path, r.rule) for r in rows[3:7]] == [("", "", None)] * 3 + [("c.org", "", None)]
    assert all(r.verdict == "block" and r.template == "/fr/*" for r in rows[7:])


def test_archives_convert_and_share_payloads(spark):
    long = b"x" * 1200
    def message(number, payload):
        return f"HTTP/1.1 200 OK\r\nRank: {number}\r\n\r\n".encode() + payload
    def archive(version, tail, bodies):
        head = f"{version} 0 test\nfields\n".encode()
        out = b"filedesc://a 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(head), head)
        return out + b"".join(b"http://a/b c 1.2.3.4 20200102030405 text/html%s %d\n%s\n" % (tail, len(b), b) for b in bodies)
    one = archive(1, b"", [message(1, long), message(2, b"short"), b"no header"])
    two = gzip.compress(archive(2, b" 200 - - 0 f", [message(3, long), message(4, b"short"), message(5, b"")]))
    folder = new_folder(spark, "test-warc")
    files = spark.createDataFrame([("x/1", bytearray(one)), ("x/2", bytearray(two))], "path string, content binary")
    archives.convert_archives(files, folder, "Rank")
    rows = archives.read_warc(archives.archives(spark, folder)).collect()
    assert Counter(row.record_type for row in rows) == {"response": 4, "revisit": 1, "resource": 1}
    revisit, = (row for row in rows if row.record_type == "revisit")
    kept, = (row for row in rows if row.record_id == revisit.refers_to)
    assert "Rank: 3" in kept.http_header and kept.payload_bytes == 1200
    assert revisit.payload_digest == hashlib.sha1(long).hexdigest() and kept.target_uri == "http://a/b c"
    with pytest.raises(ValueError):
        list(archives.parse_arc(one[:-20]))


def test_classifiers_separate_held_out_texts():
    # Made-up insults and made-up junk, for the test only.
    rows = pd.DataFrame({"text": [sentence(k, 50) + (" you 1d1ot, scum!" if k % 2 else "") for k in range(200)],
                         "toxic": [k % 2 for k in range(200)]})
    lexicon = toxicity.fit(rows[:100])
    assert [lexicon.score(text) > 0.5 for text in rows.text[100:]] == [t == 1 for t in rows.toxic[100:]]
    junk = pd.DataFrame({"text": [sentence(k, 90).replace(" ", " | " if k % 2 else " ") for k in range(300)],
                         "quality": [1 - k % 2 for k in range(300)]})
    scores = quality.fit(junk[:200]).scores(junk.text[200:].tolist())
    assert ((scores > 0.5) == (junk.quality[200:] == 1)).mean() > 0.95
    assert len(quality.fit(junk[:0]).scores(["", "a" * 100_000])) == 2


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = tokens.tokenizer_file("word_bpe_49k.json")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_duplicates.similar_documents(none).count() == 0
    assert packing.pack(packing.token_pieces(none, path).drop("ids")).count() == 0
    assert fingerprint.fingerprints(none, 3).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert toxicity.toxicity(none, toxicity.Lexicon({})).count() == 0


def test_training_samples_hold_whole_texts(spark):
    # Made-up insult far behind the start of a long text, for the test only.
    long = sentence(1, 9000) + " you 1d1ot, scum!"
    docs = spark.createDataFrame([(k, long if k % 2 else sentence(k, 50)) for k in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    every = F.lit(True)
    sample = toxicity.labelled_sample(docs, labels, "toxic", every)
    assert len(sample) == 40 and set(sample.text[sample.toxic == 1]) == {long}
    assert len(toxicity.labelled_sample(docs, labels, "toxic", every, most=7)) == 7
    few = toxicity.labelled_sample(docs, labels, "toxic", every, chars=3 * len(long))
    assert 0 < few.text.str.len().sum() <= 3 * len(long)
    assert len(toxicity.labelled_sample(docs, labels, "toxic", every, chars=1)) == 1


def test_payloads_stay_with_the_largest_of_all_64_bit_numbers():
    numbers = ["9223372036854775807", "9223372036854775806", "999999999999999999", "-5", "9223372036854775808", "", "x"]
    assert [archives.priority(n) for n in numbers] == [2 ** 63 - 1, 2 ** 63 - 2, 10 ** 18 - 1, -5, -2 ** 63, -2 ** 63, -2 ** 63]


def test_likely_rows_keep_every_key(spark):
    rows = spark.range(100_000).withColumn("text", F.col("id").cast("string"))
    keys = spark.range(0, 100_000, 40)
    kept = likely_rows(rows, keys, "id")
    assert kept.columns == ["id", "text"] and kept.join(keys, "id").count() == keys.count()
    assert kept.count() < 12_000
    assert likely_rows(rows, keys.where("id < 0"), "id").count() == 0


def test_common_shingles_are_counted_over_all_documents(spark):
    # The frequent shingle is in one of 100 sets; every other one is in a single set.
    sets = [np.array([7, 1000 + k] if k % 100 == 0 else [1000 + k], np.uint64) for k in range(20_000)]
    rows = spark.createDataFrame([(k, own.tobytes()) for k, own in enumerate(sets)] * 2, "id long, small binary")
    assert near_duplicates.common_shingles(rows).tolist() == [7]


def test_number_of_keys_does_not_grow_with_a_set():
    rng = np.random.default_rng(3)
    for size in (100, 3000, 20_000):
        own = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        keys = near_duplicates.signatures(own, near_duplicates.NO_TEXTS)
        other = near_duplicates.signatures(own[size // 6:], near_duplicates.NO_TEXTS)
        assert len(keys) == near_duplicates.BANDS and np.isin(other, keys).any()


def test_few_texts_are_held_while_they_are_scored(spark):
    rows = spark.range(3 * SCORED_ROWS + 1, numPartitions=1).select(F.col("id"), F.col("id").cast("string").alias("text"))
    most = SCORED_ROWS

    def score(texts):
        assert len(texts) <= most
        return [float(text) for text in texts]

    kept = rows_scoring(rows, score, lambda value: value % 2 == 0).collect()
    assert [row.id for row in kept] == list(range(0, 3 * most + 1, 2))
