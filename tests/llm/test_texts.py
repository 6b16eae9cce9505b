"""Encoders, archives, language model, classifier and URL lists: round trips and exact counts.

All texts, pages and lists here are made up for the tests.
"""

import base64
import datetime
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer

from loadcast.llm import ngrams, pieces, quality, token_files, url_lists, warc
from loadcast.session import work_path

ODD = [None, "", " ", "  a  b ", "x\ty\n\nz", "ﬁne ① ＡＢ", "▁a ▁", "a\x00b \x1c c", "日本語 한국어", "\U0001f642\U0001f642 ok", "Don't STOP, it's. ", "ΑΣ. İx", "word " * 30000]


def docs_of(spark, texts):
    return spark.createDataFrame([(i * 3, t, None) for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("rules", [None, "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("trim", [False, True])
def test_pieces_equal_the_library_and_cover_the_text(rules, trim):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        spec = model_pb2.ModelProto.FromString(f.read())
    if rules:  # the library's own compiled character maps
        made = sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        spec.normalizer_spec.CopyFrom(model_pb2.ModelProto.FromString(made).normalizer_spec)
    spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.escape_whitespaces = True
    spec.normalizer_spec.remove_extra_whitespaces = trim
    model = spec.SerializeToString()
    encoder, library = pieces.Encoder(model=model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in filter(None, ODD):
        ids, starts, ends = encoder.encode(text.encode())
        assert ids.tolist() == library.encode(text)
        assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all()
        if not rules and not trim:
            assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    files, dictionary = token_files.write_token_files(docs_of(spark, ODD), path, work_path(spark, "tokens"))
    rows = sorted(token_files.read_token_files(files, dictionary).collect())
    assert [r.doc_id for r in rows] == [i * 3 for i in range(len(ODD))]
    for row, text in zip(rows, ODD):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
        assert token_files.document_ids(files, dictionary, row.doc_id).tolist() == want
    assert token_files.document_ids(files, dictionary, -1) is token_files.document_ids(files, dictionary, 1) is None


def test_word_ids_equal_the_library_on_random_strings():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library, draw = token_files.WordEncoder(path), Tokenizer.from_file(path), random.Random(8)
    for _ in range(20_000):
        text = "".join(draw.choices("aBITİıßΣσé\u0307'.,!-5 \x1c日ǅŉ", k=draw.randint(1, 9)))
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), f"<u{encoder.width}").tolist() == want, ascii(text)


def test_archives_give_back_every_page(spark):
    texts = [None, "", "<p>same</p>", "<p>same</p>", "é" * 5000, "long\r\n\r\n" * 9000, "<p>same</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x.example/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    folder = work_path(spark, "warc")
    warc.write_archives(pages, folder, segment_bytes=1000, chunk_bytes=333)
    rows = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, folder).collect()}
    for i, text in enumerate(texts):
        payload, last = (text or "").encode(), max(k for k, t in enumerate(texts) if (t or "") == (text or ""))
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].record_type == ("response" if last == i else "revisit")
        assert rows[i].payload == payload if last == i else rows[i].refers_to == f"<urn:page:{last}>"


def test_archives_keep_every_row_of_a_repeated_page(spark, scratch):
    long, other = "<p>long</p>" * 9000, "<i>other</i>" * 8000
    rows = [(1, long), (1, long), (1, other), (2, "x"), (2, "x"), (3, long), (3, long), (4, None)]
    spark.createDataFrame([(i, None, t) for i, t in rows], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, scratch).collect())
    size = len(long)
    assert got == [
        (1, len(other), "response", None), (1, size, "revisit", 3), (1, size, "revisit", 3),
        (2, 1, "response", None), (2, 1, "response", None), (3, size, "response", None), (3, size, "response", None), (4, 0, "response", None),
    ]


def test_model_counts_are_exact_and_probabilities_sum_to_one(spark):
    texts = ["the cat sat", "The cat ran", "a dog sat the cat", "the the the", None, "", "dog ran a mile", "cat sat a cat sat"]
    model = ngrams.train(docs_of(spark, texts))
    counts = Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    asked = ["the cat flew", None, "sat"]
    for row, text in zip(sorted(ngrams.scored(docs_of(spark, asked), model).collect()), asked):
        words = [*(text or "").split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
    scorer = ngrams.Scorer(model)
    following = [*filter(None, counts), "new", ""]  # every known word, one unknown word, and the end
    for before in ("the", "dog", "mile", "unseen"):
        chances = [10 ** scorer.by_token([f"{before} {word}".encode()])[3][1] for word in following]
        assert sum(chances) == pytest.approx(1)


def test_classifier_tells_shouting_from_prose_on_texts_it_has_not_seen(spark):
    draw = np.random.default_rng(1)
    words = ["house", "river", "walks", "green", "under", "slowly", "winter", "and", "the"]
    line = lambda: " ".join(draw.choice(words, draw.integers(20, 300)))
    texts = [line() if i % 2 else line().upper().replace(" ", "!! ") for i in range(500)] + [None, ""]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i * 3, i % 2, None) for i in range(500)] + [(1500, None, 1)], "doc_id long, quality int, toxic int")
    network = quality.trained(docs, labels)
    rows = quality.scored(docs, network).withColumn("held_out", quality.held_out(3)).collect()
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == len(texts)
    unseen = [r for r in rows if r.held_out and r.doc_id < 1500]
    assert np.mean([(r.score >= 0.5) == (r.doc_id // 3 % 2) for r in unseen]) > 0.97
    assert quality.good_documents(docs, network).columns == docs.columns


def test_lists_count_as_they_stood_at_fetch_time(spark):
    day = lambda n: datetime.datetime(2020, 1, 1) + datetime.timedelta(days=n)
    entries = spark.createDataFrame([
        ("ads", "x.example", day(10), "add"), ("ads", "x.example", day(400), "remove"), ("ads", "x.example", day(800), "add"),
        ("spam", "a.x.example/bad", day(0), "add"), ("spam", "y.example", day(5), "add"), ("spam", "y.example", day(5), "remove"), ("spam", None, day(1), "add"),
    ], "list_name string, pattern string, changed_at timestamp, action string")
    asked = [
        ("http://x.example/", 9, []), ("http://x.example/", 10, ["ads"]), ("https://A.x.example:80/q?z", 399, ["ads"]), ("http://x.example", 400, []), ("http://x.example", 900, ["ads"]),
        ("http://u@a.x.example/bad/page", 20, ["ads", "spam"]), ("http://a.x.example/badly", 2, []), ("http://notx.example/", 20, []), ("http://y.example/", 6, []), (None, 20, []), ("no url", 20, []),
    ]
    captures = spark.createDataFrame([(i, u, day(n), "kept out") for i, (u, n, _) in enumerate(asked)] + [(99, "http://x.example/", None, "")], "page_id long, url string, fetched_at timestamp, lists string")
    rows = {r.page_id: r for r in url_lists.judged_captures(captures, entries).collect()}
    assert {i: rows[i].lists for i in range(len(asked))} == {i: lists for i, (_, _, lists) in enumerate(asked)}
    assert rows[5].pattern == "a.x.example/bad" and not rows[99].blocked


def test_empty_tables_give_empty_results(spark):
    docs = docs_of(spark, ["x"]).where("false")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, dictionary = token_files.write_token_files(docs, tokenizer, work_path(spark, "tokens"))
    assert token_files.read_token_files(files, dictionary).count() == 0
    assert ngrams.scored(docs, ngrams.train(docs)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(docs, quality.trained(docs, labels)).count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder := work_path(spark, "warc"))
    assert warc.read_archives(spark, folder).count() == 0
