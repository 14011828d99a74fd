"""Every corpus operator on small rows made up for the tests: nulls, empty and long texts, repeated
rows, odd white space and extra columns, each against a brute-force version or an exact round trip."""

import hashlib
import math
import re
import tracemalloc
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from budgetlens.llm import (exact_dedup, jaccard_join, lm_scoring, repetition, shard_packing, source_mix, toxicity, warc,
                            wavelet, window_packing)
from budgetlens.llm.jobs import tokenizer_file
from budgetlens.llm.storage import stored
from budgetlens.llm.tokens import encoder, release_encoders
from budgetlens.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 977} next{i % 13}" for i in range(9000))
BASE = " ".join(f"w{i}" for i in range(60))
TEXTS = [None, "", "  \n ", "A b", "a B", "one two three four five six", BASE, BASE + " tail", BASE.upper(), "x " + BASE + " y",
         LONG, LONG, "é è. İ q ￿", "don't <|endoftext|> $$$", "r s t r s t r s t", "line a\nline a\nline a b"]
SCHEMA = "doc_id long, text string, source string, score int, _run string, _id int"


@pytest.fixture(scope="module")
def rows():
    found = [(i, text, None if i % 5 == 0 else f"s{i % 3}", i, "x", 0) for i, text in enumerate(TEXTS)]
    return found + [found[6], (None, BASE, "s1", 1, "x", 0)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def words_of(text):
    return WORD.findall("".join(x.lower() if "A" <= x <= "Z" else x for x in text or ""))


def test_words_are_split_and_told_apart():
    words = split_words(pa.array(TEXTS))
    expected = [WORD.findall(text or "") for text in TEXTS]
    assert words.counts.tolist() == [len(x) for x in expected]
    flat = [x for text in expected for x in text]
    assert len(set(flat)) == len(set(words.hashes.tolist())) == len(set(zip(flat, words.hashes.tolist())))


def test_cached_encoding_equals_the_tokenizers_own():
    encode = encoder(tokenizer_file())
    for text in TEXTS[1:]:
        own = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert encode.encode(text) == np.array(own, "<u4").tobytes()


def test_released_encoders_leave_memory():
    kept = weakref.ref(encoder(tokenizer_file()))
    assert kept() is not None
    release_encoders()
    assert kept() is None


def test_repeated_shingles_are_counted_without_copies():
    numbers = np.random.default_rng(1).permutation(400_000).astype(np.uint64)
    held = [numbers[:300_000], numbers[200_000:], numbers[:1]]
    expected = {x: n for x, n in Counter(np.concatenate(held).tolist()).items() if n > 1}
    size = 8 * sum(map(len, held))
    tracemalloc.start()
    keys, counts = jaccard_join.repeated(held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(keys.tolist(), counts.tolist())) == expected
    assert not held and peak < 3 * size


def test_exact_groups(documents, rows, empty):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    found = exact_dedup.exact_groups(documents).collect()
    assert len(found) == len(rows)
    shas = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = shas[row.text_sha256]
        keep = max(x for x in ids if x is not None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), row.doc_id == keep)
    kept = exact_dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(x.doc_id for x in kept.collect()) == sorted(max(x for x in ids if x is not None) for ids in groups.values())
    assert exact_dedup.exact_groups(empty).count() == 0


def test_hot_texts_are_split_and_merged(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_dedup.exact_groups(many).where("group_size > 1")
    assert [tuple(x) for x in found.groupBy("keep_id", "group_size").count().collect()] == [(2997, 1000, 1000)]
    assert exact_dedup.drop_exact_duplicates(many).count() == 2001


def test_near_duplicates_match_all_pairs(documents, rows, empty):
    sets = []
    for row in rows:
        words = words_of(row[1])
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    smallest = {i: min(rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None) for i in range(len(rows))}
    expected = Counter((row[0], len(sets[i]), smallest[i]) for i, row in enumerate(rows))
    assert Counter(map(tuple, jaccard_join.similar_documents(documents).collect())) == expected
    assert jaccard_join.similar_documents(empty).count() == 0


def test_prefix_tree_finds_the_groups_of_all_pairs():
    rng = np.random.default_rng(3)
    bases = [rng.choice(400, 60, replace=False) for _ in range(6)]
    sets = [np.unique(np.r_[rng.permutation(base)[:rng.integers(45, 61)], rng.choice(400, rng.integers(0, 9))]).astype(np.uint64)
            for base in bases for _ in range(12)]
    tree, root = jaccard_join.PrefixTree(80), list(range(len(sets)))
    for keys in sets:
        tree.links(keys)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    assert len({tree.find(i) for i in range(len(sets))}) == len(set(root))
    assert len({(tree.find(i), root[i]) for i in range(len(sets))}) == len(set(root))


def test_packing_covers_every_token_once(documents, rows, empty):
    found = window_packing.pack_documents(documents, tokenizer_file(), window=64).collect()
    lengths, docs = defaultdict(list), defaultdict(list)
    for piece in found:
        assert len(piece.ids) == 4 * piece.length
        lengths[piece.sequence_id].append((piece.offset, piece.length))
        docs[piece.doc_id].append((piece.start, piece.ids))
    for pieces in lengths.values():
        pieces.sort()
        assert [x for x, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        total = sum(n for _, n in pieces)
        assert total <= 64 and total & (total - 1) == 0
    encode = encoder(tokenizer_file()).encode
    for doc_id, text, *_ in rows:
        if doc_id not in (6, None):
            assert b"".join(x for _, x in sorted(docs[doc_id])) == encode(text) + b"\x02\0\0\0"
    assert window_packing.pack_documents(empty, tokenizer_file()).count() == 0


def test_token_shards_round_trip(documents, rows, empty):
    manifest = wavelet.write_token_shards(documents, tokenizer_file(), shard_tokens=3000)
    found = sorted(wavelet.read_token_shards(manifest).collect(), key=lambda x: x.start)
    encode, start = encoder(tokenizer_file()).encode, 0
    for row, (doc_id, text) in zip(found, sorted(((r[0], r[1]) for r in rows), key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        ids = encode(text) + b"\x01\0\0\0"
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids) // 4, ids)
        start += row.n_tokens
    assert wavelet.read_token_shards(wavelet.write_token_shards(empty, tokenizer_file())).count() == 0


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (64, 2), (1000, 50000), (4097, 7)])
def test_wavelet_matrix_answers_as_the_sequence_does(size, top):
    values = np.random.default_rng(size).integers(0, top, size).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(values)
    assert (matrix.values() == values).all() and (matrix.access(np.arange(size)) == values).all()
    for value in {*values[:3].tolist(), top + 5}:
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, size // 3, size) == np.count_nonzero(values[size // 3:] == value)


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", LONG), (None, "http://f", "q")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {x.page_id: x for x in warc.read_archives(warc.write_archives(table, roll_bytes=200)).collect()}
    assert {k: (v.record_type, v.refers_to) for k, v in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert found[1].payload_bytes == len("<p>é</p>".encode()) and found[5].payload == LONG and found[1].payload_digest == found[2].payload_digest
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0
    again, first = (sorted(x.sha1 for x in warc.write_archives(table, roll_bytes=200).collect()) for _ in range(2))
    assert again == first


def test_archives_of_many_files_are_the_same_on_every_run(spark):
    pages = spark.range(60_000).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                       F.repeat(F.sha2(F.col("id").cast("string"), 256), (F.col("id") % 7).cast("int")).alias("html"))
    runs = [warc.write_archives(pages.repartition(n), shard_bytes=1_000_000, roll_bytes=300_000).collect() for n in (3, 5)]
    first, again = (sorted((x.path.rpartition("/")[2], x.records, x.sha1) for x in run) for run in runs)
    assert first == again and len(first) > 12 and sum(x[1] for x in first) == 60_000


def test_repetition_measures(documents, rows):
    found = {x.doc_id: x for x in repetition.repetition_rules(documents).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert found[6].kept and not found[14].kept


def test_shards_are_even_and_gapless(spark, documents, rows, empty):
    found = shard_packing.assign_shards(documents, 3).collect()
    assert Counter(x.doc_id for x in found) == Counter(r[0] for r in rows)
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot text").otherwise(F.repeat(F.lit("ab "), (F.col("id") % 90).cast("int"))).alias("text"))
    shards = shard_packing.assign_shards(many, 8).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(shards) == 8 and max(x["size"] for x in shards) < 1.03 * min(x["size"] for x in shards)
    assert all(x.rows == x.slots == x["last"] + 1 for x in shards)
    assert shard_packing.assign_shards(empty, 8).count() == 0


def test_equal_texts_share_a_shard_that_can_take_them(spark):
    quarter = [(i, "same") for i in range(125)] + [(i, f"t{i:03}") for i in range(125, 4000)]
    documents = spark.createDataFrame(quarter, "doc_id long, text string")
    found = {x.doc_id: x for x in shard_packing.assign_shards(documents, 8).collect()}
    assert len({found[i].shard for i in range(125)}) == 1
    assert all(x.size == len(dict(quarter)[i]) + 1 and x.text_crc32 == zlib.crc32(dict(quarter)[i].encode()) for i, x in list(found.items())[:200])
    rows = Counter(x.shard for x in found.values())
    assert max(rows.values()) - min(rows.values()) <= 15


def test_texts_are_sorted_in_one_shuffle_by_a_short_key(spark, documents):
    plan = exact_dedup.exact_groups(documents)._jdf.queryExecution().executedPlan().toString()
    sorted_part = plan[:plan.index("rangepartitioning")]
    assert sorted_part.count("Exchange") == 1
    long_beginning = "b" * exact_dedup.BEGINNING
    alike = spark.createDataFrame([(1, long_beginning + "x"), (2, long_beginning + "y"), (3, long_beginning + "x")], "doc_id long, text string")
    assert {(x.doc_id, x.keep_id) for x in exact_dedup.exact_groups(alike).collect()} == {(1, 3), (2, 2), (3, 3)}


def test_every_source_keeps_within_a_block_of_its_share(spark, documents, rows, empty):
    assert Counter(x.doc_id for x in source_mix.mix_sources(documents).collect()) == Counter(r[0] for r in rows)
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.element_at(F.array(*map(F.lit, "aaabbc")), (F.col("id") % 6 + 1).cast("int")).alias("source"))
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    found = source_mix.mix_sources(many, weights, block_bytes=2, slots=10).collect()
    assert all(x.release <= x.slot < x.deadline for x in found)
    order = {x.slot: x.source for x in found}
    seen = Counter()
    for slot in range(1000):
        seen[order[slot]] += 1
        assert all(abs(seen[s] - (slot + 1) * w) < 1 for s, w in weights.items())
    mixed = source_mix.in_mixed_order(documents)
    assert mixed.columns == documents.columns and mixed.count() == len(rows)
    assert source_mix.mix_sources(empty).count() == 0


@pytest.mark.parametrize("weights", [{"a": 0.5005, "b": 0.4994, "c": 0.0001}, {"a": 0.50049, "b": 0.49951}, {"a": 1 / 3, "b": 2 / 7, "c": 8 / 21}])
def test_uneven_weights_are_kept_over_several_periods(spark, weights):
    documents = spark.createDataFrame([(i, "t", source) for i, source in enumerate(weights)], "doc_id int, text string, source string")
    shares = source_mix.target_shares(documents, weights)
    assert {x.period for x in shares.collect()} == {source_mix.SLOTS}
    plan = [x.source for x in source_mix.pfair_period(shares).orderBy("slot").collect()]
    exact = all(abs(w * source_mix.SLOTS - round(w * source_mix.SLOTS)) < 1e-6 for w in weights.values())
    seen = Counter()
    for slot, source in enumerate(plan * 3, 1):
        seen[source] += 1
        allowed = 1 if exact else 1 + slot / source_mix.SLOTS
        assert all(abs(seen[s] - slot * w) < allowed + 1e-6 for s, w in weights.items())


def test_model_scores_and_exact_base(documents, rows, empty):
    model, vocabulary = lm_scoring.train(documents, known_words=20)
    tokens = [[*words_of(r[1]), None] for r in rows]
    counts = Counter(x for text in tokens for x in text)
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = {r[0]: (len(t), len(t), sum(math.log10((counts[x] + 0.5) / whole) for x in t)) for r, t in zip(rows, tokens)}
    found = lm_scoring.score_texts(documents, model, vocabulary).collect()
    for row in found:
        size, known, base = expected[row.doc_id]
        assert (row.n_tokens, row.n_known) == (size, known) and abs(row.base_score - base) < 1e-6
    assert sum(x.score for x in found) > sum(x.base_score for x in found)
    assert lm_scoring.score_texts(empty, *lm_scoring.train(empty)).count() == 0


def test_windows_follow_the_mixture_of_a_table_in_several_files(spark, scratch):
    documents = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.col("id"), F.repeat(F.lit(" word"), 5000)).alias("text"),
                                       F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"))
    slots = {x.doc_id: x.slot for x in source_mix.mix_sources(documents).collect()}
    order = sorted(slots, key=slots.get)
    for part in (order[:3], order[3:15], order[15:]):
        documents.where(F.col("doc_id").isin(part)).coalesce(1).write.mode("append").parquet(f"{scratch}/mixed")
    packed = corpus_pipeline.pack(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    first = packed.where("start = 0").orderBy("sequence_id").select("doc_id").collect()
    assert len(first) == 60 and [slots[x.doc_id] for x in first] == sorted(slots.values())


def test_a_filter_too_large_to_send_loses_no_counts(documents, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SEGMENT_TOKENS", 5000)
    scores = []
    for max_bits in (lm_scoring.MAX_BITS, 1 << 12):
        model, vocabulary = lm_scoring.train(documents, max_bits=max_bits)
        scores.append(Counter((x.doc_id, x.n_tokens, round(x.score, 6)) for x in lm_scoring.score_texts(documents, model, vocabulary).collect()))
    assert scores[0] == scores[1]


def test_large_rows_are_stored_in_small_groups(spark):
    kept = stored(spark.range(100).coalesce(1), "rows", 16)
    groups = [pq.ParquetFile(x.removeprefix("file://")).metadata.num_row_groups for x in kept.inputFiles()]
    assert groups == [7] and kept.count() == 100


def test_next_word_probabilities_add_up_to_one(spark):
    rng = np.random.default_rng(8)
    ranks = np.minimum(rng.zipf(1.3, 60_000), 20_000)
    texts = [" ".join(f"w{x}" for x in part) for part in np.array_split(ranks, 300)]
    model, _ = lm_scoring.train(spark.createDataFrame([(x,) for x in texts], "text string"))
    words, _ = lm_scoring.tokens(pa.array([" ".join(f"w{x}" for x in np.unique(ranks))]))
    counts = Counter(ranks.tolist())
    for seen in (1, 2, 20, max(counts.values())):
        before, _ = lm_scoring.tokens(pa.array([f"w{min(counts, key=lambda x: abs(counts[x] - seen))}"]))
        pairs = np.ravel(np.column_stack([np.repeat(before[0], len(words)), words]))
        assert abs(np.sum(10 ** model.log_probabilities(pairs, model.counts.counts)[1::2]) - 1) < 0.05


def test_pairs_that_occur_once_are_counted(spark):
    text = " ".join(f"w{i}" for i in range(500))
    held = lm_scoring.build_filter(spark.createDataFrame([(text,)], "text string"), 501)
    sequence, _ = lm_scoring.tokens(pa.array([text]))
    assert (held.counts(lm_scoring.bigrams(sequence) | lm_scoring.PAIR) >= 1).all()


def test_filter_reads_counts_back_within_a_level():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 1 << 63, 2000, dtype=np.uint64), rng.integers(1, 5000, 2000)
    counted = lm_scoring.CountFilter(np.zeros(1 << 17, np.uint8), 4)
    counted.add(keys, counts)
    ratio = counted.counts(keys) / counts
    assert (ratio > 1 / lm_scoring.STEP).all() and np.mean(ratio < lm_scoring.STEP) > 0.97
    assert np.mean(counted.counts(rng.integers(0, 1 << 63, 2000, dtype=np.uint64)) > 0) < 0.05


def test_a_null_id_loses_no_link(spark):
    texts = [(None, BASE), (1, BASE), (2, BASE + " tail"), (3, "other words")]
    found = jaccard_join.similar_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()
    assert {(x.doc_id, x.component_id) for x in found} == {(None, 1), (1, 1), (2, 1), (3, 3)}


def small_corpus(spark, folder):
    # labels, insults and texts made up for this test
    plain = [" ".join(f"p{i}x{k}" for k in range(60)) for i in range(40)]
    texts = [f"{text} {'a zonkish fool' if i % 4 == 0 else 'a quiet river'}" for i, text in enumerate(plain)]
    texts += [texts[1], texts[1] + " end", texts[2] + " end", None, "", "lone"]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = spark.createDataFrame([(i, x, None, f"s{i % 3}", len(x or "")) for i, x in enumerate(texts)], schema)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, scratch):
    texts = small_corpus(spark, scratch)
    toxic = {i for i, x in enumerate(texts) if x and "zonkish" in x}
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert name == "packing" or docs.columns == columns
        kept[name] = {x.doc_id for x in docs.select("doc_id").collect()}
    assert kept["toxicity"] == set(range(len(texts))) - toxic
    exact = kept["exact dedup"]
    assert Counter(texts[i] or "" for i in exact) == Counter({texts[i] or "" for i in kept["toxicity"]})
    shingles = {i: {tuple(w[k:k + 5]) for w in [words_of(texts[i])] for k in range(max(1, len(w) - 4)) if w} for i in exact}
    alike = {(a, b) for a in exact for b in exact if a < b and shingles[a] and shingles[b] and
             len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])}
    assert alike and kept["near duplicates"] == exact - {b for _, b in alike}
    assert kept["source mix"] == kept["packing"] == kept["near duplicates"]


def test_toxicity_learns_folds_and_excuses(spark):
    # insults and texts made up for this test
    rows = [(i, f"plain talk number {i} about gardens and {'a zonkish fool' if i % 4 == 0 else 'quiet rivers'}") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(documents, labels, exceptions=["zonkish cheese"])
    texts = ["you z0nk1sh person", "you zоnkish person", "some zonkish cheese", "gardens and rivers", "", None]
    scores = [lexicon.score(x) for x in texts]
    assert min(scores[:2]) > 0.3 > max(scores[2:])
    found = spark.createDataFrame([(x,) for x in texts], "text string").select(toxicity.toxicity(lexicon).alias("s")).collect()
    assert [round(x.s, 9) for x in found] == [round(x, 9) for x in scores]
    assert toxicity.learn_lexicon(documents, labels.limit(0)).score("anything") < 0.3


def test_checksums_of_ids_are_unsigned(spark):
    assert spark.sql("SELECT crc32(X'01000000')").first()[0] == zlib.crc32(b"\x01\0\0\0")
