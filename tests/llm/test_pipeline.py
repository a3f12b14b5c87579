"""The corpus pipeline on small made-up tables, and brute-force versions of what its operators decide."""

from __future__ import annotations

import hashlib
import random
import re

import corpus_pipeline
import pytest
import xxhash

from reelflow.llm import exact_dedup, personal_data, phrase_index, quality, simhash, url_filter
from reelflow.llm.tokens import token_encoder, default_tokenizer

WORDS = [f"word{n}" for n in range(300)]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(count, seed=1):
    """Made-up texts with odd spacing, capitals and copies."""
    chosen = random.Random(seed)
    texts = [chosen.choice((" ", "  ", "\n", "\t")).join(chosen.choices(WORDS, k=chosen.randrange(40))).capitalize() for _ in range(count)]
    return [*texts, *texts[:9], None, "", " ", texts[0].replace(" ", "\t"), "Ünï cöde\x0bwörds", "x" * 5000]


def _docs(spark, texts):
    return spark.createDataFrame([(n, t, "en", "made up", len(t or "")) for n, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Tables of good, shouting and insulting texts with an exact copy, a near copy and a benchmark passage."""
    root, chosen = str(tmp_path_factory.mktemp("corpus")), random.Random(4)
    good = [" ".join(chosen.choices(WORDS, k=120)) for _ in range(60)]
    loud = [" ".join(w.upper() + "!!" for w in chosen.choices(WORDS, k=120)) for _ in range(60)]
    rude = [" ".join(chosen.choices(WORDS, k=118) + ["moron", "scum"]) for _ in range(60)]
    passage = " ".join(f"question{n}" for n in range(12))
    extra = [good[0].replace(" ", "  "), f"{good[1]} {passage}", " ".join(chosen.choices(WORDS, k=3000))]
    extra.append(extra[-1] + " more")
    _docs(spark, good + loud + rude + extra).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(n, int(n < 60), int(n >= 120)) for n in range(180)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, good, extra


def test_pipeline_packs_clean_documents_once(spark, corpus):
    root, good, extra = corpus
    expected = {n: text for n, text in enumerate(good)} | {182: extra[2]}
    expected[180] = extra[0]                                   # of equal texts the longer one stays
    del expected[0]
    encoder = token_encoder(default_tokenizer())
    rows = corpus_pipeline.run(spark, root).collect()
    lengths = {}
    for row in rows:
        lengths[row.doc_id] = lengths.get(row.doc_id, 0) + row.length
    assert lengths == {n: len(encoder.encode([text])[0]) // 4 + 1 for n, text in expected.items()}


def test_pipeline_of_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_labels_without_good_documents_select_none(spark):
    docs = _docs(spark, _texts(20))
    labels = spark.createDataFrame([(n, 0, n % 2) for n in range(20)], "doc_id long, quality int, toxic int")
    assert quality.selected_documents(docs, labels).count() == 0
    assert quality.selected_documents(docs, labels.limit(0)).count() == 0 == quality.select_documents(docs, labels.limit(0)).count()
    assert quality.selected_documents(docs.limit(0), labels).count() == 0


def test_fingerprints_match_counting_bit_by_bit(spark):
    texts = _texts(30)
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprint_components(_docs(spark, texts)).collect()}
    for n, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[n] == f"{bits:016x}", text


def test_equal_texts_match_a_comparison_in_memory(spark):
    texts = _texts(40)
    bare = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in texts]
    rows = exact_dedup.exact_duplicates(_docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        group = [n for n, text in enumerate(bare) if text == bare[row.doc_id]]
        keep = min(group, key=lambda n: (-len(texts[n] or ""), n))
        assert tuple(row) == (row.doc_id, keep, len(group), keep == row.doc_id, hashlib.sha256(bare[row.doc_id].encode()).hexdigest())


def test_a_benchmark_searched_in_parts_gives_the_same_hits(spark):
    texts = [t for t in _texts(40) if t]
    items = spark.createDataFrame([(n, " ".join(t.split()[3:30])) for n, t in enumerate(texts[:12])], "item_id long, text string")
    index = phrase_index.build_index(_docs(spark, texts))
    whole = sorted(phrase_index.search_benchmark(index, items).collect())
    assert sum(len(r.hits) for r in whole) > 10
    assert sorted(phrase_index.search_benchmark(index, items, most_windows=7).collect()) == whole


def _patterns_by_hand(text):
    """The fixed patterns as plain regular expressions, each followed by its check."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def test_fixed_patterns_match_plain_expressions():
    # Made-up fragments of personal data, put together at random.
    parts = ["a.b", "@", "x-y", ".com", ".", "..", " ", "-", "+1", "(555)", "010", "255", "256", "0", "007", "4111 1111 1111 1111", "1", "99", "%", "é", "\n"]
    chosen = random.Random(8)
    for _ in range(20_000):
        text = "".join(chosen.choices(parts, k=chosen.randrange(1, 14)))
        assert sorted(personal_data.base_spans(text)) == sorted(_patterns_by_hand(text)), text
    assert [k for k, *_ in personal_data.base_spans("1.2.3." + "0" * 5000)] == [1]


def test_rules_match_a_search_for_the_longest(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    chosen = random.Random(6)
    hosts, paths = ["net", "example.net", "a.EXAMPLE.net", "xexample.net", "example.com", "b.org", "net.org", ""], ["/", "/en/x", "/en", "/de/1?q", "/fr/#f", ""]
    urls = [f"{chosen.choice(('http://', 'x://', ''))}{chosen.choice(hosts)}{chosen.choice(paths)}" for _ in range(150)] + [None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for row in url_filter.page_verdicts(pages, labels).collect():
        rest = (urls[row.page_id] or "").partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and best[0] + best[1])
        assert best is None or row.verdict == best[2]
