"""Encoding texts by their distinct pieces, and what workers hold after it."""

from __future__ import annotations

import random
from array import array
from types import SimpleNamespace

from tokenizers import Tokenizer

from reelflow.llm import storage
from reelflow.llm.tokens import TokenEncoder, default_tokenizer, token_encoder


def _ids(library, texts):
    return [array("I", library.encode(text or "", add_special_tokens=False).ids).tobytes() for text in texts]


def test_words_beside_punctuation_and_line_ends_need_no_split_pattern():
    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return library.encode_batch_fast(texts, **options)

    seen, library, encoder = [], Tokenizer.from_file(default_tokenizer()), TokenEncoder(default_tokenizer())
    encoder._tokenizer = Recorder()
    texts = ["Ein verärgertes zebra###\nQuarrelsome señores,%%% зебра!", "Two  or more zebra?!\nQuarrelsome"]  # made up for this test
    found = encoder.encode(texts)
    assert not any(word in text for text in seen for word in ("verärgertes", "zebra", "uarrelsome", "señores", "зебра"))
    assert found == _ids(library, texts)


def test_ids_equal_those_of_whole_texts():
    # Made-up texts of parts that the split pattern treats in different ways.
    parts = ["a", "Word", "été", "'s", "'", "re", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\u3000", ".", "###", "<|endoftext|>", "|>",
             "endoftext", "2025", "\xb2", "漢字", "Привет", "\u0301", "_", "\0", "\u0120", "\u010a", "×"]
    draw, library = random.Random(3), Tokenizer.from_file(default_tokenizer())
    encoder = TokenEncoder(default_tokenizer(), remembered=100)
    for _ in range(20):
        texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(100)] + [None]
        assert encoder.encode(texts) == _ids(library, texts)
    assert encoder.encode([]) == []


def test_plain_words_need_no_split_pattern():
    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return library.encode_batch_fast(texts, **options)

    # Made-up texts: only pieces other than plain letters go through the pattern.
    seen, library, encoder = [], Tokenizer.from_file(default_tokenizer()), TokenEncoder(default_tokenizer())
    encoder._tokenizer = Recorder()
    texts = ["One quarrelsome zebra, running.\nDon't stop", "été 2025 <|endoftext|> a\tb  c", "", None]
    found = encoder.encode(texts)
    assert not any("quarrelsome" in text or "zebra" in text or "running" in text for text in seen)
    assert found == [array("I", library.encode(text or "", add_special_tokens=False).ids).tobytes() for text in texts]


def test_workers_return_unused_memory_after_their_batches(monkeypatch):
    events = []
    monkeypatch.setattr(storage.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: events.append("returned")))
    for batch in storage.giving_back_memory(lambda batches: (2 * batch for batch in batches))(iter([1, 2])):
        events.append(batch)
    assert events == [2, 4, "returned"]


def test_workers_keep_the_encoder_only_for_work_that_needs_it():
    encoder = token_encoder(default_tokenizer())
    assert list(storage.giving_back_memory(lambda batches: batches, keeps=True)(iter([1]))) == [1]
    assert token_encoder(default_tokenizer()) is encoder
    assert list(storage.giving_back_memory(lambda batches: batches)(iter([1]))) == [1]
    assert token_encoder.cache_info().currsize == 0
