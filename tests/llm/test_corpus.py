"""Corpus preparation on small made-up documents, against brute force, round trips and worked results."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelflow.llm import (components, exact_dedup, packing, personal_data, phrase_index, quality, repeated_passages,
                          simhash, token_records, tokens, url_filter, warc)

# Made-up texts: null, empty, white space only, odd spaces, marks, copies and a long one.
ODD_TEXTS = [None, "", " \n\t", "one", "a  b\n\nc ", "it's  we'll go,　now. ", "x" * 5000, "same words here",
             "same  words\there", "same words here", "café <|endoftext|> naïve\x1c\x85 end", "word " * 3000]
SCHEMA = "doc_id long, text string, id string, bits int, source string"


def _docs(spark, texts):
    return spark.createDataFrame([(n, text, "x", 1, None) for n, text in enumerate(texts)], SCHEMA)


def _made_up_texts(count=60, seed=3):
    """Random words with shared passages of 40 to 70 words at random places."""
    chance = random.Random(seed)
    words = [f"w{n}" for n in range(400)]
    shared = [" ".join(chance.choices(words, k=k)) for k in (40, 49, 50, 51, 70)]
    return [" ".join(part for _ in range(chance.randrange(4)) for part in
                     (" ".join(chance.choices(words, k=chance.randrange(60))), chance.choice(shared)))
            for _ in range(count)]


def _ids(text, end):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_token_records_hold_the_library_ids_in_order(spark):
    texts = ODD_TEXTS + _made_up_texts(20)
    rows = sorted(token_records.token_record_digests(_docs(spark, texts)).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array(_ids(text, 2), "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_records.token_record_digests(_docs(spark, [])).count() == 0


def test_a_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.unframe(bytes(record)) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_packing_places_every_token_once(spark):
    texts = ODD_TEXTS + _made_up_texts(40)
    pieces = packing.pack_documents(_docs(spark, texts)).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append((p.start, bytes(p.token_ids)))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for n, text in enumerate(texts):
        assert b"".join(ids for _, ids in sorted(documents[n])) == np.array(_ids(text, 0), "<u4").tobytes()
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 1024 and filled & (filled - 1) == 0


def test_uncut_examples_keep_all_limits(spark):
    chance = random.Random(1)
    rows = [(n, chance.randrange(1, 60), chance.randrange(0, 30)) for n in range(300)]
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=40, waiting=50)
    examples = spark.createDataFrame(rows, "example_id long, n_tokens int, n_loss_tokens int")
    placed = packing.pack_examples(examples, limits).collect()
    assert sorted(r.example_id for r in placed) == list(range(300))
    bins = {}
    for r in placed:
        bins.setdefault(r.sequence_id, []).append(rows[r.example_id])
    assert all(len(b) <= 4 and sum(x[1] for x in b) <= 100 and sum(x[2] for x in b) <= 40 for b in bins.values())


@pytest.mark.parametrize("most", [1, 4, 200])
def test_repeated_passages_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST_REFERENCES", most)
    texts = ODD_TEXTS + _made_up_texts()
    found = {r.doc_id: r for r in repeated_passages.without_repeated_passages(_docs(spark, texts)).collect()}
    first = {}
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        covered = {i + k for i, w in enumerate(windows) if first.get(w, n) < n for k in range(50)}
        for window in windows:
            first.setdefault(window, n)
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        assert (found[n].n_words, found[n].n_removed, found[n].kept_text) == (len(words), len(covered), kept)


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    htmls = [None, "", "<p>é</p>", "<p>é</p>", "x" * 3500, "y" * 2000]
    pages = spark.createDataFrame([(n, None if n == 2 else f"http://h/a b\n{n}", h, "u") for n, h in enumerate(htmls)],
                                  "page_id long, url string, html string, uri string")
    rows = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    for n, html in enumerate(htmls):
        payload = (html or "").encode()
        assert rows[n].payload_bytes == len(payload)
        assert rows[n].payload_digest == warc._base32(hashlib.sha1(payload).digest())
    assert {n: r.refers_to for n, r in rows.items() if r.record_type == "revisit"} == {0: 1, 2: 3}


def test_components_are_labelled_with_their_smallest_node(spark):
    edges = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 21), (22, 20), (7, 7), (30, 31), (30, 31)] + [(n, n + 1) for n in range(100, 130)]
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == (
        {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20, 22: 20, 30: 30, 31: 30} | {n: 100 for n in range(100, 131)})
    assert len(rows) == len({r.node for r in rows})


def test_fingerprint_links_match_all_pairs(spark, monkeypatch):
    chance = random.Random(5)
    bits = [chance.getrandbits(64) for _ in range(40)] + [0, 1, 3, 7, 1 << 63]
    bits += [b ^ 1 << chance.randrange(64) ^ 1 << chance.randrange(64) for b in bits[:30] for _ in range(2)]
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    prints = spark.createDataFrame(list(enumerate(signed)), "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: prints)
    label = list(range(len(bits)))
    for _ in bits:
        for a in range(len(bits)):
            for b in range(len(bits)):
                if (bits[a] ^ bits[b]).bit_count() <= 2:
                    label[a] = min(label[a], label[b])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(_docs(spark, [])).collect()} == dict(enumerate(label))


def test_fingerprints_of_odd_texts(spark):
    rows = {r.doc_id: r for r in simhash.fingerprint_components(_docs(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert {rows[n].fingerprint for n in (0, 1, 2)} == {"0" * 16} and {rows[n].component_id for n in (0, 1, 2)} == {0}
    assert rows[9].component_id == rows[7].component_id


def test_exact_duplicates_ignore_white_space(spark):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(_docs(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert {n: rows[n].keep_id for n in (0, 1, 2)} == {0: 2, 1: 2, 2: 2}      # the longest stays
    assert [rows[n].keep_id for n in (7, 8, 9)] == [8, 8, 8] and rows[8].kept and rows[7].group_size == 3
    assert rows[3].text_sha256 == hashlib.sha256(b"one").hexdigest()
    kept = exact_dedup.drop_exact_duplicates(_docs(spark, ODD_TEXTS))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert kept.count() == len(ODD_TEXTS) - 4


def test_later_documents_join_the_seen_texts(spark, tmp_path):
    seen = exact_dedup.SeenTexts(spark, str(tmp_path))
    seen.add(_docs(spark, ["a b", "c"]))
    seen.add(spark.createDataFrame([(10, "a  b")], "doc_id long, text string"))
    assert sorted((r.keep_id, r.group_size) for r in seen.groups().collect()) == [(1, 1), (10, 2)]


def test_benchmark_windows_match_brute_force(spark):
    texts = ODD_TEXTS + _made_up_texts(40)
    items = [(1, "ONE!"), (2, None), (3, "--"), (10, " ".join(texts[-1].split()[:14]) or "w1"), (11, "same, words-here"),
             (12, " ".join((texts[20] or "").split()[5:30]) or "w2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in phrase_index.benchmark_contamination(_docs(spark, texts), benchmark).collect()}
    for n, text in enumerate(texts):
        words, hit, met = phrase_index.words(text or ""), set(), set()
        for key, item in items:
            own = phrase_index.words(item or "")
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at:at + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        met.add(str(key))
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        assert (rows[n].n_words, rows[n].n_hit, rows[n].n_items, rows[n].items_sha256) == (len(words), len(hit), len(met), digest)


def test_short_benchmark_items_drop_no_documents(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = _docs(spark, ["They live in Paris now", f"so {passage} it ends", passage[:-4], None])
    items = spark.createDataFrame([(1, "Paris"), (2, passage), (3, None), (4, "it ends")], "item_id long, text string")
    assert sorted(r.doc_id for r in phrase_index.drop_contaminated(docs, items).collect()) == [0, 2, 3]
    assert {r.doc_id for r in phrase_index.benchmark_contamination(docs, items).collect() if r.contaminated} == {0, 1}


def test_index_is_stored_in_row_groups_of_few_segments(spark):
    chosen = random.Random(3)
    words = [f"w{n}" for n in range(1000)]
    # Each of these made-up texts fills a segment of some 2 MB.
    docs = _docs(spark, [" ".join(chosen.choices(words, k=phrase_index.SEGMENT_WORDS)) for _ in range(6)]).coalesce(1)
    index = phrase_index.build_index(docs)
    files = [pq.ParquetFile(file.removeprefix("file://")).metadata for file in index.inputFiles()]
    assert sum(file.num_rows for file in files) == 6
    assert max(file.row_group(n).total_byte_size for file in files for n in range(file.num_row_groups)) < 8_000_000


def test_proximity_allows_words_in_between(spark):
    index = phrase_index.build_index(_docs(spark, ["a b x c", "a b c", "c b a"]))
    item = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    found = {slop: sorted(r.doc_id for r in phrase_index.search_benchmark(index, item, slop=slop).collect() if r.items)
             for slop in (0, 1)}
    assert found == {0: [1], 1: [0, 1]}


def test_quality_model_separates_grades_on_held_out_texts(spark):
    chance = random.Random(2)
    plain = [f"word{n}" for n in range(200)]

    def text(grade):  # insults for grade 0, shouting for grade 1
        words = chance.choices(plain, k=chance.randrange(20, 200))
        if grade == 1:
            return " ".join(w.upper() + "!!" for w in words)
        return " ".join(words + ["moron", "scum"] * (grade == 0))

    grades = [n % 3 for n in range(600)] + [None]
    docs = _docs(spark, [text(g) for g in grades])
    ratings = spark.createDataFrame([(n, g) for n, g in enumerate(grades) if n < 300 or g is None], "doc_id long, grade int")
    model = quality.fit_quality_model(docs, ratings, levels=2)
    rows = quality.score_documents(docs, model).filter("doc_id BETWEEN 300 AND 599").collect()
    right = sum(round(r.expected_grade) == grades[r.doc_id] for r in rows)
    assert len(rows) == 300 and right >= 285
    assert quality.score_documents(_docs(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS)


# Made-up personal data and credentials.
PERSONAL = ("Write to a.b@mail.example.com, @x.y or c@d; ip 10.0.0.256 and 10.0.0.25. Card 4111 1111 1111 1111 "
            "or 4111111111111112, call +1 (555) 010-9999 or +12 3")


def test_fixed_patterns_find_personal_data():
    found = [(personal_data.KINDS[k], PERSONAL[a:b]) for k, a, b in personal_data.base_spans(PERSONAL)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]


def test_the_classifier_adds_credentials_only(spark):
    keys = [f"some text password={hashlib.md5(bytes([n])).hexdigest()} more, section A{n}2345678 too" for n in range(60)]
    docs = _docs(spark, ODD_TEXTS + keys + [PERSONAL])
    rows = {r.doc_id: r for r in personal_data.personal_data_spans(docs).collect()}
    assert len(rows) == len(ODD_TEXTS) + 61 and not any(rows[n].spans for n in range(len(ODD_TEXTS)))
    assert rows[len(ODD_TEXTS)].spans.startswith("secret:10:")
    assert rows[len(rows) - 1].n_email == 1


def test_labelers_are_judged_on_all_documents(spark):
    # Made-up passwords, in one of 50 documents.
    texts = [f"password=hunter{n}hunter{n} too" if n % 50 == 0 else f"see section A{n}2345678 too" for n in range(600)]
    found = personal_data.find_candidates(_docs(spark, texts))
    model = personal_data.train_span_model(found, per_ballot=10)
    ballots = np.array([personal_data.votes(t, *span) for t in texts for span in personal_data._candidates(t, [])])
    _, reliability = personal_data.estimate_kinds(ballots, np.ones(len(ballots)))
    assert len(ballots) == 600 and np.allclose(model.reliability, reliability)
    rows = personal_data.judge_candidates(found, model).collect()
    assert {r.doc_id for r in rows if r.findings} == set(range(0, 600, 50))


def test_long_keys_plain_passwords_and_short_cards_are_judged(spark):
    # Made-up tokens of 155 characters, passwords without digits, and a card number made for tests.
    tokens_ = ["eyJ" + (hashlib.sha512(bytes([n])).hexdigest() * 2)[:152] for n in range(40)]
    names = ["password=correcthorse" + "abcdefghij"[n % 10] for n in range(40)]
    texts = [f"login {word} ends" for word in tokens_ + names]
    assert [personal_data._candidates(t, []) for t in texts] == [[(6, len(t) - 5)] for t in texts]
    for card in ("378282246310005", "3782 822463 10005"):
        [span] = personal_data._candidates(f"paid by {card} today", [])
        assert span == (8, 8 + len(card)) and personal_data.votes(f"paid by {card} today", *span)[2] == 2
    assert personal_data._candidates("the password: is long, " + "x" * 100_000, []) == []
    plain = [f"see section A{n}2345678 too" for n in range(40)]
    rows = personal_data.personal_data_spans(_docs(spark, texts + plain)).collect()
    assert {r.doc_id: r.spans for r in rows} == {
        n: f"secret:6:{len(t) - 5}" if n < len(texts) else "" for n, t in enumerate(texts + plain)}


def test_rules_and_templates_judge_addresses(spark):
    urls = [None, "nothing", "http://A.Net/x", "http://example.NET/en/1", "https://x.example.com/de/1?q=/en/", "http://a.org/fr/",
            "http://net?x", "http://example.com#/de/"] + [f"http://shop.example/{kind}/{n}" for kind in ("spam", "news") for n in range(60)]
    pages = spark.createDataFrame([(n, u, "h") for n, u in enumerate(urls)], "page_id long, url string, host string")
    bad = spark.createDataFrame([(n, int("spam" in u)) for n, u in enumerate(urls) if u and "shop" in u], "page_id long, bad int")
    rows = {r.page_id: r for r in url_filter.judge_addresses(pages, bad).collect()}
    assert len(rows) == len(urls)
    assert [(rows[n].rule, rows[n].verdict) for n in range(8)] == [
        (None, "allow"), (None, "allow"), ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
        ("org/fr/", "allow"), (None, "allow"), (None, "allow")]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[4].path) == ("", "", "x.example.com", "/de/1")
    assert {rows[n].verdict for n in range(8, 68)} == {"block"} and {rows[n].verdict for n in range(68, 128)} == {"allow"}


def test_deep_paths_are_judged_by_their_own_branches(spark):
    urls = [f"http://shop.example/a/b/c/d/e/{kind}/x/p{n}" for kind, count in (("spam", 60), ("news", 90)) for n in range(count)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    bad = spark.createDataFrame([(n, int("spam" in u)) for n, u in enumerate(urls)], "page_id long, bad int")
    rows = url_filter.judge_addresses(pages, bad).collect()
    assert len(rows) == len(urls) and {(r.template, r.verdict) for r in rows} == {
        ("/*/*/*/*/*/spam/*/*", "block"), ("/*/*/*/*/*/news/*/*", "allow")}
