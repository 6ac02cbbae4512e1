"""Operators on document texts, against plain versions over small rows that the tests build."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from crashlens.llm import (benchmark_overlap, language, mixture, quality, repeated_passages, similar_fingerprints,
                           token_counts, toxicity)
from crashlens.llm.piecewise_hash import add_piecewise_hashes, likeness
from crashlens.llm.prefix_trie import vocabulary_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score int"


def table(spark, texts):
    """Rows with two columns that also are names of results."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "own", 7) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, blanks, a null, a repeated row and a long one."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("sen", "dor", "pli", "vax", "gun", "ost")]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = prose(40)
    rows = [(i, prose(draw.randint(5, 90))) for i in range(30)]
    rows += [(30 + i, f"{prose(9)} {shared}\n{prose(draw.randint(0, 9))}") for i in range(12)]
    rows += [(50 + i, rows[i][1]) for i in range(5)] + [(60, rows[0][1] + " end"), (61, prose(9_000))]
    rows += [(70, None), (71, ""), (72, " \t\n "), (73, "Zß é x"), (73, "Zß é x"), (None, shared)]
    return rows


def spoken(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 20])
def test_repeated_passages_match_a_plain_count(spark, texts, block_bytes):
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in sorted(texts, key=lambda r: order(r[0])):
        words = spoken(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), order(i))
    expected = []
    for i, text in texts:
        words = spoken(text)
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < order(i):
                gone.update(range(k, k + 13))
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = repeated_passages.remove_repeated_passages(table(spark, texts), block_bytes=block_bytes)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "score", "n_removed", "kept_text",
                             "cut_text"]
    for r in found.filter("n_removed > 0").collect():
        assert " ".join(spoken(r["cut_text"])) == r["kept_text"]
    rows = [tuple(r) for r in found.select("doc_id", "n_words", "n_removed", "kept_text").collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_near_duplicate_groups_match_all_pairs(spark, texts):
    def fingerprint(text):
        words = spoken("".join(c.lower() if c.isascii() else c for c in text or ""))
        parts = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    expected = sorted(((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(texts, prints, group)), key=str)
    docs = table(spark, texts)
    found = similar_fingerprints.group_by_fingerprint(docs)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected
    kept = similar_fingerprints.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.filter("doc_id is not null").collect()) == sorted(
        {g for g in least.values() if g is not None})


def test_dense_bucket_links_everything_in_reach():
    import numpy as np

    values = np.array([0] + [1 << i for i in range(30)] + [(1 << 50) - 1], np.uint64)
    left, right = similar_fingerprints.links_of_buckets(np.zeros(len(values), "i8,i8"), values, 4)
    assert len(set(left.tolist()) | set(right.tolist())) == 31 and len(left) == 30


def test_benchmark_overlap_matches_a_plain_search(spark, texts):
    passage = " ".join(spoken(texts[35][1])[12:40])
    items = [(1, passage.upper()), (2, "katu lomi"), (3, "losen, midor"), (None, "tuvax"), (4, None), (5, "?!"), (1, passage)]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = []
    for i, text in texts:
        words, hit, ids = find(text), set(), set()
        for item, pattern in items:
            wanted = find(pattern)
            size = min(13, len(wanted))
            for a in range(len(wanted) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == wanted[a:a + size]:
                        hit.update(range(b, b + size))
                        ids |= {str(item)} - {"None"}
        expected.append((i, len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for items_bytes in (100, 1 << 20):
        found = benchmark_overlap.mark_benchmark_overlap(table(spark, texts), benchmark, items_bytes=items_bytes)
        rows = [tuple(r) for r in found.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()]
        assert sorted(rows, key=str) == sorted(expected, key=str)


def test_token_counts_match_the_best_cut(spark, texts):
    import sentencepiece

    model = vocabulary_model()
    pieces = token_counts.Pieces(model)
    scores = token_counts.rank_scores(pieces)
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    known = {vocabulary.id_to_piece(i).replace("▁", " ").encode(): int(scores[i]) for i in range(259, pieces.size)}

    def count(word):
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[end - 1][0] - 15_000_000, 1, best[end - 1][1] + 1)]
            ways += [(best[k][0] + known[word[k:end]], end - k, best[k][1] + 1) for k in range(end) if word[k:end] in known]
            best.append(max(ways)[::2])
        return best[-1][1]

    few = [r for r in texts if r[0] != 61]
    # Made-up long words: an address, text without spaces, and runs that pieces span everywhere.
    few += [(80, "see https://example.org/" + "international/understanding-" * 20 + "?page=7 now"), (81, "今天天气很好，我们去公园。" * 15),
            (82, "x " + "=" * 301), (83, "extraordinarily" * 30 + " end " + "-" * 64)]
    found = token_counts.count_tokens(table(spark, few), model).select("doc_id", "n_tokens").collect()
    expected = [(i, sum(count(b" " + w.encode()) for w in spoken(t))) for i, t in few]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_language_is_told_by_its_pieces(spark):
    sayings = {"en": "the house that they were looking for is not there", "de": "das haus das sie gesucht haben ist nicht dort",
               "fr": "la maison que nous cherchons est dans cette rue"}
    rows = [(i, " ".join(random.Random(i).sample(s.split(), 8)), lang) for lang, s in sayings.items() for i in range(30)]
    docs = spark.createDataFrame([*rows, (90, "unlabelled", None)], "doc_id long, text string, lang string")
    model = vocabulary_model()
    learnt = language.piece_probabilities(docs, model)
    asked = spark.createDataFrame([(1, "they were there"), (2, "sie haben das gesucht"), (3, "cette maison"), (4, None),
                                   (5, "12 + 3"), (6, ""), (7, "siehabendasgesucht" * 40)], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_language(asked, *learnt, model).collect()}
    assert [found[i][0] for i in range(1, 8)] == ["en", "de", "fr", "und", "und", "und", "de"]
    assert all(0 <= score <= 1 for _, score in found.values())


def test_piecewise_hashes_stay_alike_after_an_edit(spark, texts):
    long = next(t for i, t in texts if i == 61)
    rows = [(1, long, long), (2, long, long[:20_000] + "changed" + long[20_100:]), (3, long, long[::-1]), (4, None, ""), (5, "a", "b")]
    hashed = add_piecewise_hashes(spark.createDataFrame(rows, "doc_id long, a string, b string"), fa="a", fb="b")
    near = {r[0]: r[1] for r in hashed.select("doc_id", likeness(F.col("fa"), F.col("fb"))).collect()}
    assert near[1] == near[4] == 1 and near[2] > 0.9 and near[3] < 0.3 and 0 <= near[5] < 1


def test_quality_tells_prose_from_junk(spark, texts):
    # Made-up junk: one word over and over, words full of symbols, lists of numbers and a hex dump.
    prose = [(i, re.sub(r"(\w+ \w+ \w+ \w+ \w+)", r"\1.", t)) for i, t in texts if i is not None and t and len(t) > 60]
    junk = [(100 + i, "spam " * (20 + i)) for i in range(8)] + [(120 + i, "##w$$ !!x|| " * (9 + i)) for i in range(8)]
    junk += [(140 + i, " ".join(str(7_919 * n) for n in range(i, 90 + i))) for i in range(4)]
    junk += [(150, ",".join(str(7_919 * n) for n in range(90))), (151, " ".join(f"{2_654_435_761 * n % 2**32:08x}" for n in range(90)))]
    docs = table(spark, prose + junk)
    kept = quality.only_prose(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in prose}


# Made-up prose in scripts without spaces or capitals.
OTHER_SCRIPTS = [
    "今天天气很好，我们去公园散步。孩子们在草地上玩耍，老人坐在长椅上聊天。湖边有许多花，颜色鲜艳。中午我们在附近的小饭馆吃了面条。",
    "昨日は友達と一緒に京都へ行きました。古いお寺を見て、静かな庭を歩きました。昼ごはんにはおいしい蕎麦を食べて、川のそばで休みました。",
    "เมื่อวานนี้ฉันไปตลาดกับแม่ เราซื้อผักและผลไม้หลายอย่าง แม่ทำอาหารเย็นอร่อยมาก หลังจากนั้นเรานั่งคุยกันที่ระเบียงบ้าน",
    "ذهبنا أمس إلى السوق القديم في وسط المدينة. اشترينا الخبز والفواكه الطازجة، ثم جلسنا في مقهى صغير نشرب الشاي.",
]


def test_rare_scripts_are_prose_too(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    asked = spark.createDataFrame([*enumerate(OTHER_SCRIPTS), (9, "好" * 300), (10, "★☆■□◆◇" * 40)], "doc_id long, text string")
    kept = quality.only_prose(docs.unionByName(asked.withColumn("doc_id", -1 - F.col("doc_id"))))
    assert sorted(-1 - r["doc_id"] for r in kept.filter("doc_id < 0").collect()) == [0, 1, 2, 3]


def test_toxic_words_are_learnt_in_any_company(spark, texts):
    draw = random.Random(3)
    calm = [t for i, t in texts if t and 60 < len(t) < 900]
    rows = [(i, (w := draw.choice(calm).split()) and " ".join(w), 0) for i in range(120)]
    for i in range(60):  # "grumblefoot" and "snarkwit" stand for insults
        words = draw.choice(calm).split()
        for insult in ("grumblefoot", "snarkwit"):
            words.insert(draw.randrange(len(words)), insult)
        rows.append((200 + i, " ".join(words), 1))
    labelled = spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.train_model(labelled)
    # Made-up insults in quotes and brackets, inside compounds and in text without spaces.
    hidden = ['you "grumblefoot" and (snarkwit)', "a supergrumblefoot and *megasnarkwit*", "你是grumblefoot我snarkwit不" + "好" * 900]
    asked = spark.createDataFrame([(1, calm[0]), (2, calm[1] + " you grumblefoot and snarkwit"), (3, None), (4, ""),
                                   *enumerate(hidden, 5)], "doc_id long, text string")
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(asked, model).collect()}
    assert min(found[i] for i in (2, 5, 6, 7)) >= 0.3 > max(found[1], found[3], found[4])


def test_mixture_reaches_target_shares(spark):
    rows = [(i, "word " * 40, "en" if i % 10 else "de", f"s{i % 4}") for i in range(4_000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    goals = {"lang": {"en": 0.7, "de": 0.3}, "source": {"s0": 0.4, "s1": 0.2, "s2": 0.2, "s3": 0.2}}
    drawn = mixture.sampled_documents(docs, targets=goals, keep=0.2)
    assert drawn.columns == docs.columns
    rows = drawn.collect()
    assert abs(len(rows) / 4_000 - 0.2) < 0.03
    assert abs(sum(r["lang"] == "de" for r in rows) / len(rows) - 0.3) < 0.05
    assert abs(sum(r["source"] == "s0" for r in rows) / len(rows) - 0.4) < 0.06


def test_smallest_of_many_sources_reaches_its_target(spark):
    rows = [(i, "word " * (8 if i < 5_000 else 40), "en", f"s{i % 5_000}") for i in range(10_000)]
    docs = spark.createDataFrame([*rows, *[(20_000 + i, "word " * 8, "en", "small") for i in range(10)]],
                                 "doc_id long, text string, lang string, source string")
    kind = F.lit("all")
    goals = {"source": {"small": 0.00012}, "lang": {"en": 1.0}, "topic": {"all": 1.0}}
    found = mixture.sampling_chances(docs, F.col("source"), F.col("lang"), kind, targets=goals, keep=0.2)
    tokens = F.sum(F.ceil(F.char_length("text") / 4) * F.col("chance"))
    share = found.filter("source = 'small'").agg(tokens).first()[0] / found.agg(tokens).first()[0]
    assert abs(share / 0.00012 - 1) < 0.01


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [(1, "x")]).filter("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = vocabulary_model()
    results = [
        repeated_passages.remove_repeated_passages(docs), similar_fingerprints.group_by_fingerprint(docs),
        benchmark_overlap.mark_benchmark_overlap(docs, benchmark), token_counts.count_tokens(docs, model),
        language.identify_language(docs, *language.piece_probabilities(docs, model), model), quality.only_prose(docs),
        toxicity.score_toxicity(docs, toxicity.train_model(docs.withColumn("toxic", F.lit(1)))),
        mixture.sampled_documents(docs), add_piecewise_hashes(docs, fingerprint="text")]
    assert [r.count() for r in results] == [0] * len(results)
