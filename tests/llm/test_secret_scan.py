import random
import re

import pytest

from crashlens.llm.secret_scan import RULES, find_secrets, trigram_index, trigram_query

SCHEMA = "doc_id long, text string, secrets string, shard int"


def plain(text):
    """The same search without an index."""
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, m.end()))
    return [(RULES[order].kind, start, end) for start, order, end in sorted(found)]


@pytest.fixture(scope="module")
def texts():
    """Made-up secrets of every kind and things that only look like them, between other words."""
    draw = random.Random(8)
    some = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    upper, lower, hexes = "ABCXYZ0189", "abcxyz0189_", "0123456789abcdef"
    parts = ["", "é𝔘ß", "the token of", "AKIA", "a b", "\n", "pass word", "SECRET", "secret=token=", "akia" + some(upper, 16)]
    parts += [f"Password: '{some(lower, n)}'" for n in (11, 12, 30)] + [f'API_KEY = "{some(lower, 14)}"', "api key=" + some(lower, 20)]
    parts += ["AKIA" + some(upper, n) for n in (13, 14, 20)] + [some(hexes, n) for n in (15, 16, 40)]
    parts += ["-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----", "ghp_" + some("aZ9", 36), "ghx_" + some("aZ9", 36),
              "xoxb-" + some("aZ9-", 12), "AIza" + some("aZ9_", 35), "eyJ" + some("aZ9", 9) + ".eyJ" + some("aZ9", 9) + "." + some("aZ9", 9)]
    rows = [(i, draw.choice([" ", "", "x"]).join(draw.choices(parts, k=draw.randrange(7)))) for i in range(600)]
    rows += [(900, None), (901, ""), (902, "word " * 50_000 + "token=" + "q" * 20), (903, "token: " + "z" * 13 + " " + "AKIA" + "B" * 70_000)]
    return rows + [rows[3], (3, "token=" + "r" * 15), (None, "secret: " + "s" * 15), (-5, "passwd='" + "t" * 15)]


@pytest.mark.parametrize("all_trigrams", [False, True])
def test_secrets_match_a_plain_search(spark, texts, all_trigrams):
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in texts], SCHEMA)
    found = find_secrets(docs, index=trigram_index(docs) if all_trigrams else None)
    assert found.columns == docs.columns
    rows = [(r["doc_id"], r["text"], [tuple(s) for s in r["secrets"]], r["shard"]) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(((i, t, plain(t), 7) for i, t in texts), key=str)


def test_queries_hold_the_trigrams_that_a_match_needs():
    sets = lambda *texts: {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}
    assert trigram_query(r"AKIA[A-Z0-9]+") == sets("akia")
    assert trigram_query(r"(?i:token|api_?key)\s*=") == sets("token", "apikey", "api_key")
    assert trigram_query(r"abc(x+def|[0-9]ghi)?") == sets("abc")
    assert trigram_query(r"(x+def|[0-9]ghi)") == sets("def", "ghi")
    assert trigram_query(r"(abc|.+)") == trigram_query(r"[0-9a-f]{16,}") == trigram_query("ab") == {frozenset()}


def test_no_texts(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_are_digested(spark, tmp_path, texts):
    from hashlib import sha256

    from crashlens.llm.secret_scan import document_secrets

    spark.createDataFrame(texts[:200], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row, (_, text) in zip(document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect(), texts):
        common = [s for s in plain(text) if s[0] in ("assign", "access", "hex")]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [
            sum(s[0] == kind for s in common) for kind in ("assign", "access", "hex")]
        assert row["base_sha256"] == sha256(",".join("%s:%d:%d" % s for s in common).encode()).hexdigest()
        assert row["spans"] == ",".join("%s:%d:%d" % s for s in plain(text))
