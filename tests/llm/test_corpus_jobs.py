"""Corpus jobs on small made-up texts, against brute-force answers and exact round trips."""

import base64
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from larkspur.llm import (decontamination, near_dedup, personal_data, quality_classifier, quality_rules,
                          sentencepiece_codec, substring_dedup, suffix_dedup, url_filter, warc, windows)

# Made-up corpus: random words with copies, edited copies, a shared passage, repetition and odd texts.
_random = random.Random(5)
WORDS = ["".join(_random.choice("abcdeéßñ") for _ in range(_random.randint(2, 8))) for _ in range(400)]


def prose(n):
    return [_random.choice(WORDS) for _ in range(n)]


def corpus():
    base, passage = prose(200), prose(70)
    edited = [list(base) for _ in range(4)]
    for i, copy in enumerate(edited):
        copy[20 * i + 5] = "changed"
    texts = [" ".join(base), " ".join(base), *map(" ".join, edited)]
    texts += [" ".join(prose(60) + passage + prose(40)) for _ in range(6)]
    texts += [" ".join(prose(100)) for _ in range(10)]
    texts += ["word " * 300, "ab" * 400, "", None, "one", "one", "  \n\t ", "Straße\u0000 é\n" * 60, " ".join(prose(49))]
    return [(7 * i, text) for i, text in enumerate(texts)]


def frame(spark, rows, schema="doc_id bigint, text string"):
    """Rows in a table with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame(rows, schema).withColumns({"key": F.lit(1), "packed": F.lit("x"), "n": F.lit(None)})


@pytest.fixture(params=[50_000, 2])
def bucket_limit(request, monkeypatch):
    monkeypatch.setattr(windows, "BUCKET_LIMIT", request.param)


def repeated(rows, split, width, earlier):
    """Per text: its symbols and the places covered by a window that an earlier place has."""
    first, out = {}, {}
    for doc, text in sorted(rows):
        symbols = split((text or "").encode())
        for i in range(len(symbols) - width + 1):
            first.setdefault(tuple(symbols[i:i + width]), (doc, i))
    for doc, text in rows:
        symbols = split((text or "").encode())
        gone = set()
        for i in range(len(symbols) - width + 1):
            if earlier(first[tuple(symbols[i:i + width])], (doc, i)):
                gone.update(range(i, i + width))
        out[doc] = symbols, gone
    return out


def test_repeated_passages_match_brute_force(spark, bucket_limit):
    rows = corpus()
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(frame(spark, rows)).collect()}
    for doc, (found, gone) in repeated(rows, bytes.split, 50, lambda a, b: a[0] < b[0]).items():
        kept = b" ".join(w for i, w in enumerate(found) if i not in gone)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept_text) == (len(found), len(gone), kept.decode())


def test_repeated_strings_match_brute_force(spark, bucket_limit):
    rows = corpus()
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(frame(spark, rows)).collect()}
    for doc, (found, gone) in repeated(rows, list, 100, lambda a, b: a < b).items():
        kept = bytes(b for i, b in enumerate(found) if i not in gone)
        assert (got[doc].n_bytes, got[doc].n_removed, bytes(got[doc].kept_bytes)) == (len(found), len(gone), kept)
        assert got[doc].n_spans == sum(i - 1 not in gone for i in gone)


def test_repeated_rows_and_missing_ids(spark, bucket_limit):
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(1, text), (1, text), (2, text), (None, text), (3, text + " more"), (4, "short")]
    got = substring_dedup.remove_repeated_passages(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 90, 0), (1, 90, 0), (1, 90, 0), (2, 90, 90), (3, 91, 90), (4, 1, 0)]
    got = suffix_dedup.remove_repeated_strings(frame(spark, rows)).collect()
    n = len(text)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [
        (0, n, 0), (1, n, 0), (1, n, 0), (2, n, n), (3, n + 5, n), (4, 5, 0)]


def test_long_words_that_differ_stay_apart(spark):
    # Words of 2,048 letters that a polynomial modulo 2**64 cannot tell apart, whatever its base.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(49))
    rows = [(1, f"{one} {rest}"), (2, f"{other} {rest}")]
    passages = substring_dedup.remove_repeated_passages(frame(spark, rows))
    assert [r.n_removed for r in passages.collect()] == [0, 0]
    groups = near_dedup.near_duplicate_groups(frame(spark, [(1, one), (2, other)]))
    assert sorted(r.component_id for r in groups.collect()) == [1, 2]


def shingles(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def boilerplate_pairs(groups=400, size=200):
    """Made-up texts that share most of their words; every two in a row share a little more."""
    common = prose(size)
    own = lambda n: [f"own{_random.random()}" for _ in range(n)]
    texts = []
    for _ in range(groups):
        both = own(6)
        texts += [" ".join(common + both + own(13)) for _ in range(2)]
    return list(enumerate(texts))


def test_similar_pairs_within_boilerplate_are_grouped(spark):
    rows = boilerplate_pairs()
    sets = [shingles(t) for _, t in rows]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert alike(0, 1) >= 0.87 and alike(0, 2) < 0.85 and alike(1, 3) < 0.85
    got = near_dedup.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d - d % 2 for d, _ in rows}


def test_stage_drops_copies_that_are_80_percent_alike(spark):
    base = prose(204)
    rows = [(1, " ".join(base)), (2, " ".join(base[:186] + prose(18))), (3, " ".join(base[:160] + prose(44)))]
    alike = lambda a, b: len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert 0.8 <= alike(rows[0][1], rows[1][1]) < 0.85 and alike(rows[0][1], rows[2][1]) < 0.8
    assert {r.doc_id for r in near_dedup.keep_one_of_each_group(spark, frame(spark, rows), "").collect()} == {1, 3}


def test_near_duplicates_match_all_pairs(spark):
    rows = corpus()
    sets, root = {d: shingles(t) for d, t in rows}, {d: d for d, _ in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[b] = min(root[a], root[b])
    got = near_dedup.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        d: (len(sets[d]), root[d], root[d] == d) for d in sets}


def test_quality_counts_and_verdicts(spark):
    good = [(i, " ".join(prose(80))) for i in range(40)]
    noise = [(100 + i, " ".join(w + "%%$" for w in prose(80))) for i in range(10)]
    odd = [(200, "a b c\na b c\n\nx"), (201, None), (202, "no " * 60)]
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(100, 0), (101, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality_rules.judge_quality(frame(spark, good + noise + odd), labels).collect()}
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in noise)
    assert tuple(got[200])[1:7] == (7, 7, 0, 1, 6, True) and tuple(got[201])[1:7] == (0, 0, 0, 0, 0, True)
    assert got[100].n_symbols == 240 and got[202].n_repeat_words == 60 and got[202].base_failed


def test_all_trusted_documents_count_however_their_ids_travel(spark, monkeypatch):
    docs = frame(spark, [(i, " ".join(prose(20))) for i in range(60)] + [(None, "no id"), (61, None)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(3, 1), (None, 1)], "doc_id bigint, quality int")
    sent = quality_rules.log_ratios(docs, labels)
    monkeypatch.setattr(quality_rules, "BROADCAST_IDS", 1)
    assert (sent == quality_rules.log_ratios(docs, labels)).all() and sent.any()
    assert quality_rules.with_trust(docs, labels).where("trusted").count() == 20


def test_classifier_tells_held_out_noise_from_prose(spark):
    rows = [(i, " ".join(prose(60) if i % 4 else [w + "!!" for w in prose(60)])) for i in range(300)]
    docs = frame(spark, rows + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(299, None)], "doc_id bigint, quality int")
    model = quality_classifier.train(docs, labels)
    got = {r.doc_id: r for r in quality_classifier.score_documents(docs, model).collect()}
    right = sum(got[i].predicted == int(i % 4 > 0) for i in range(200, 300))
    assert right >= 97 and 0 <= got[900].score <= 1 and got[900].score == got[901].score


def test_leaks_are_found_exact_and_edited(spark):
    item = prose(30)
    edited = item[:10] + ["new"] + item[11:20] + item[21:]
    rows = [(1, " ".join(prose(50) + item + prose(50))), (2, " ".join(prose(30) + edited)),
            (3, " ".join(prose(200))), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(frame(spark, rows), benchmark).collect()}
    assert set(got) == {1, 2} and got[1].score == 1.0 and (got[1].start_word, got[1].end_word) == (50, 80)
    assert 0.8 < got[2].score < 1.0


def test_copies_with_many_changed_words_are_found(spark):
    # Made-up items; in each copy 10 to 20 % of the words are changed, evenly spread.
    items = [prose(n) for n in (16, 39, 59) for _ in range(2)]
    rows = []
    for i, (item, changes) in enumerate(zip(items, (2, 3, 5, 7, 7, 11))):
        copy = list(item)
        for c in range(changes):
            copy[(c + 1) * len(item) // (changes + 1)] = f"changed{c}"
        rows += [(10 * i + n, " ".join(prose(40) + copy + prose(40))) for n in range(3)]
    rows.append((90, " ".join(prose(20) + items[0])))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(spark, rows), benchmark).collect()}
    assert got == {(doc, doc // 10) for doc, _ in rows[:-1]} | {(90, 0)}


def test_leaks_among_texts_and_items_that_share_a_phrase(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ENTRIES", 50)
    phrase = "which of the following statements is true about".split()
    items = [phrase + prose(20) for _ in range(40)]
    texts = [prose(30) + phrase + prose(60) for _ in range(40)]
    for i in range(0, 40, 4):  # every fourth text holds an edited copy as well
        texts[i] = texts[i] + items[i][:12] + ["new"] + items[i][13:]
    rows = [(None if i == 8 else i, " ".join(text)) for i, text in enumerate(texts)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")
    found = decontamination.find_leaks(frame(spark, rows + rows[:1]), benchmark).collect()
    assert sorted((r.doc_id if r.doc_id is not None else 8, r.item_id) for r in found) == [(0, 0)] + [(i, i) for i in range(0, 40, 4)]
    block = next(decontamination.item_blocks(benchmark))
    docs = frame(spark, rows + rows[:1])
    left = docs.mapInArrow(decontamination._without_leaks(block), docs.schema).select("doc_id").collect()
    assert sorted(r.doc_id for r in left) == [i for i in range(40) if i % 4]


def test_short_items_are_found_whole(spark):
    # Made-up questions of one to seven words.
    items = ["Who wrote Larkspur?", "Larkspur?", "name the seven hills of old Larkspur", "Who wrote Larkspur?", " "]
    rows = [(1, "so: who wrote larkspur? nobody"), (2, "who wrote a larkspur"), (3, "name the seven hills of old Larkspur"),
            (4, "name the seven hills of new Larkspur"), (5, "who wrote"), (6, "Larkspur? " * 2)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = [tuple(r) for r in decontamination.find_leaks(frame(spark, rows), benchmark).collect()]
    assert sorted(got) == [(1, 0, 1.0, 1, 4), (1, 1, 1.0, 3, 4), (1, 3, 1.0, 1, 4), (3, 2, 1.0, 0, 7), (6, 1, 1.0, 0, 1)]


def test_personal_data_in_plain_sight_and_in_disguise():
    # Made-up addresses and numbers.
    text = "mail ann.b@mail.example.org or 10.0.0.1, card 4111 1111 1111 1111, +1 (555) 010-9999; not 300.1.1.1"
    plain, spans = personal_data.all_spans(text)
    assert plain == spans and [text[a:z] for _, a, z in spans] == [
        "ann.b@mail.example.org", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    hidden = "write ann [at] mail (dot) example dot org or \u0430nn@mail.org"
    assert [hidden[a:z] for _, a, z in personal_data.disguised_spans(hidden)] == [
        "ann [at] mail (dot) example dot org", "\u0430nn@mail.org"]
    assert personal_data.all_spans("look at the dot on one two of them") == ([], [])
    assert personal_data.all_spans("9" * 50_000 + "a" * 50_000 + "@") == ([], [])


def test_spelled_addresses_under_any_top_level_domain():
    # Made-up addresses.
    for address in ("ann at mail dot it", "ann at mail dot ch", "ann at post dot mail dot eu", "ann@mail dot nl",
                    "ann at mail dot com dot br", "ann at mail dot museum", "ann at the dot com"):
        text = f"write to {address}, please"
        assert [text[a:z] for _, a, z in personal_data.disguised_spans(text)] == [address]
    for prose_text in ("look at the dot in the middle", "draw them one at a time, look at each dot at once",
                       "we looked at some dot patterns"):
        assert personal_data.all_spans(prose_text) == ([], [])


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 9_000
    pages = [(1, "http://a/ b", long), (2, None, "x"), (3, "http://c", "x"), (4, "http://d", None), (5, "u", ""), (6, "v", "x")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("original", F.lit(9))
    warc.write_archives(table, str(tmp_path / "archive"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "archive")).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 2, 4: None, 5: 4, 6: 2}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].refers_to or bytes(got[page_id].payload) == payload


def test_url_rules_and_parts(spark):
    urls = ["HTTP://WWW.Example.ORG/es/x?q#f", "http://example.org/en/12", "http://example.org/en/2", "https://a.com/fr/1",
            "http://b.com/de/", "http://notexample.org/es/1", "no address", None, "x://h?://y/z", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("z"))
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].rule for i in range(10)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", "org/",
                                                None, None, None, None]
    assert [(got[i].host, got[i].path) for i in (0, 6, 7, 8)] == [("www.example.org", "/es/x"), ("", ""), ("", ""), ("h", "")]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_url_templates_reach_the_last_segment(spark):
    # Made-up sites laid out alike: people drop the print view, which only the seventh segment tells apart.
    rows = []
    for host in range(30):
        for n in range(10):
            path = f"https://s{host}.example/a/b/{n}/c/x{host}y{_random.choice('abcdefgh')}/d"
            rows += [(path, "keep"), (path + "/print", "drop")]
    rows += [(None, "drop"), ("no address", "Drop"), ("https://s1.example/new/place", None), rows[0]]
    labels = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "label_id bigint, url string, label string")
    got = url_filter.judge_labelled_urls(labels.withColumns({"n": F.lit(1), "shape": F.lit("x")})).collect()
    assert sorted(r.label_id for r in got) == list(range(len(rows)))
    assert all(r.verdict == r.label for r in got if r.host and r.label)
    assert any(r.held_out and r.label == "drop" for r in got)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_encoding_equals_the_model_and_decodes_exactly(spark):
    from sentencepiece import SentencePieceProcessor
    model = sentencepiece_codec.read_model()
    rows = [(i, t) for i, t in corpus() if t is None or "\0" not in t] + [(999, "  a\t\tb 漢字 😀  the end.\n"), (998, "x" * 3000)]
    got = {r.doc_id: r for r in sentencepiece_codec.encode_documents(frame(spark, rows), model).collect()}
    library = SentencePieceProcessor(model_proto=model)
    for doc, text in rows:
        assert got[doc].token_ids == library.encode(text or "") and got[doc].round_trip


def test_empty_tables(spark):
    docs = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for result in (substring_dedup.remove_repeated_passages(docs), suffix_dedup.remove_repeated_strings(docs),
                   near_dedup.near_duplicate_groups(docs), quality_rules.judge_quality(docs, labels),
                   personal_data.find_personal_data(docs), url_filter.judge_urls(pages),
                   decontamination.find_leaks(docs, spark.createDataFrame([], "item_id bigint, text string")),
                   quality_classifier.score_documents(docs, quality_classifier.train(docs, labels))):
        assert result.count() == 0
