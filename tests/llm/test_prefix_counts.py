"""Token counts of prefixes, against encoding every prefix with the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelflow.llm.prefix_counts import PrefixCounter, longest_prefix, prefix_counts, token_budgets, tokens_of_prefix
from reelflow.llm.tokens import default_tokenizer

# Made-up parts that split in unusual ways: contractions, runs of white space, special tokens and their beginnings.
PARTS = ["a", "aa", "he", "ll", "tion", " the", "don't", "'", "'re", "'ll", "'v", "1", "23", "é", "日本", "ß", "🙂", "==", "====",
         ".", ",", " ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "<|endoftext|>", "<|end", "|>", "Hello"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def _all_prefixes(library, text):
    return [len(e.ids) for e in library.encode_batch([text[:k + 1] for k in range(len(text))], add_special_tokens=False)]


def test_every_prefix_has_the_librarys_count(library):
    counter, chosen = PrefixCounter(default_tokenizer()), random.Random(5)
    texts = ["".join(chosen.choices(PARTS, k=chosen.randrange(14))) for _ in range(1500)] + ["a" * 700, " " * 300 + "b"]
    for text, steps in zip(texts, counter.encode(texts)):
        assert np.frombuffer(steps, np.int16).cumsum().tolist() == _all_prefixes(library, text), text


def test_questions_about_documents_with_odd_rows(spark, library):
    long = "One line of an endless text.\n" * 4000
    texts = {1: None, 2: "", 3: "Short text", 4: long, 5: "  \n "}
    docs = spark.createDataFrame([(k, t, "x") for k, t in [*texts.items(), (3, "Short text")]], "doc_id long, text string, steps string")
    rows = prefix_counts(docs).select("doc_id", "n_tokens", longest_prefix("steps", 7).alias("fits"),
                                      tokens_of_prefix("steps", F.lit(7)).alias("seven")).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 3, 4, 5]
    for row in rows:
        text = texts[row.doc_id] or ""
        counts = _all_prefixes(library, text[:200])
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.fits == max([k + 1 for k, n in enumerate(counts) if n <= 7], default=0)
        assert row.seven == (counts[min(7, len(counts)) - 1] if counts else 0)


def test_budget_of_a_corpus(spark, sf_small, library):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    expected = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    rows = token_budgets(docs).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == expected
    assert all(r.over_limit == (r.n_tokens > 512) == (r.fitting_chars < len(r.text or ""))
               for r in token_budgets(docs).join(docs.select("doc_id", "text"), "doc_id").collect())
    assert token_budgets(docs.limit(0)).collect() == []
