"""Each corpus operator against a brute-force version on small rows, odd ones included."""

from __future__ import annotations

import gzip
import html
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from marquee.llm import jobs
from marquee.llm.byte_bpe import ByteBpe
from marquee.llm.fixity import audit_replicas, read_archive, write_archive
from marquee.llm.knn import top_neighbours
from marquee.llm.line_quality import keep_good, learn_quality, marginals, score_quality
from marquee.llm.main_text import extract_main_text, main_text
from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.notices import license_labels
from marquee.llm.outliers import judge_documents
from marquee.llm.packing import pack_documents, plan_packing
from marquee.llm.token_counts import PieceCounter, count_tokens, read_pieces
from tests.conftest import data_root

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size int, band int, label int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdeéßñ") for _ in range(rnd.randrange(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: exact and near copies, nulls, empty, very short and long texts, clashing columns."""
    base = prose(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(base), " ".join(near), None, "", " \n\t ", "one", "one", "two words", " ".join(prose(2, 40_000))]
    texts += [" ".join(prose(10 + i, 30 + i)) + ".\n" + " ".join(prose(500 + i, 20)) for i in range(40)]
    texts += ["spam ham " * 60, "a# b% c& " * 30, "line one here\nline one here\nother line\n", "x\r\ny z w 中文"]
    rows = [
        (i, text, None if i % 7 == 3 else "en", None if i % 11 == 5 else f"s{i % 3}", None, "x", 1, 2, None)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in docs.collect()}


def brute_groups(texts: dict[int, str]) -> dict[int, int]:
    bags = {}
    for i, text in texts.items():
        words = WORD.findall(text)
        bags[i] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else None
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and bags[a] and bags[b]:
                shared = sum((bags[a] & bags[b]).values())
                if shared >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - shared):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(docs, empty):
    got = {row.doc_id: row.group_id for row in near_duplicate_groups(docs).collect()}
    assert got == brute_groups(texts_of(docs))
    assert got[2] == got[1] == 0 and got[7] == 6 and got[4] == 4
    assert near_duplicate_groups(empty).isEmpty()


def test_near_duplicates_in_a_large_group_with_different_edits(spark):
    base, rows = prose(3, 300), []
    for i in range(150):
        words = list(base)
        words[random.Random(i).randrange(300)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(prose(2000 + i, 60) + base[:25])) for i in range(50)]  # a shared passage only
    got = {row.doc_id: row.group_id for row in near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {got[i] for i in range(150)} == {0}
    assert all(got[1000 + i] == 1000 + i for i in range(50))


def test_near_duplicates_among_texts_that_share_most_of_their_words(spark):
    passage, texts = prose(4, 270), {}
    for pair in range(60):  # two texts of a pair share 5 words more than texts of different pairs
        common = prose(3000 + pair, 5)
        for i in (2 * pair, 2 * pair + 1):
            texts[i] = " ".join(passage + common + prose(4000 + i, 32))
    got = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    expected = brute_groups(texts)
    assert all(expected[i] == i - i % 2 for i in texts)
    assert {row.doc_id: row.group_id for row in got} == expected


def test_token_counts_match_the_tokenizer_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        pieces = read_pieces(file.read())
    vocabulary = [("<unk>", 0.0), *pieces, *[(f"<0x{i:02X}>", 0.0) for i in range(256)]]
    whole = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    expected = lambda text: len(whole.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
    got = {row.doc_id: row.n_tokens for row in count_tokens(docs, path).collect()}
    assert got == {i: expected(text) for i, text in texts_of(docs).items()}
    counter, rnd = PieceCounter(pieces), random.Random(4)
    for _ in range(300):
        text = "".join(rnd.choice(["a", " ", "  ", "é", "中", "🎉", "the", "\n", "in"]) for _ in range(rnd.randrange(25)))
        assert counter.count(text) == expected(text), text
    assert count_tokens(empty, path).isEmpty()


def brute_counts(text: str) -> tuple[int, int, int, int, int]:
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = defaultdict(list)
    for k in range(len(words) - 4):
        windows[tuple(words[k : k + 5])].append(k)
    repeated = {k + i for places in windows.values() if len(places) > 1 for k in places for i in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_quality_rules_count_whole_texts_and_reject_outliers(docs, empty):
    got = {row.doc_id: row for row in judge_documents(docs).collect()}
    for i, text in texts_of(docs).items():
        counts = brute_counts(text)
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.kept and row.base_failed)
    assert all(got[i].kept for i in range(10, 50))
    assert judge_documents(empty).isEmpty()


def test_symbol_ridden_text_is_an_outlier(spark):
    rows = [(i, " ".join(prose(i, 50 + i % 40)), "en", "s") for i in range(120)]
    rows.append((999, " ".join(word + "###%%%" for word in prose(999, 60)), "en", "s"))
    got = {row.doc_id: row for row in judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not got[999].kept and not got[999].base_failed
    assert all(got[i].kept for i in range(120))


@pytest.mark.parametrize("repeated", ["lines", "words"])
def test_text_that_only_repeats_is_an_outlier(spark, repeated):
    def text(i: int) -> str:
        words = prose(i, 240)
        if i == 999 and repeated == "words":
            words[100:123] = words[:23]
        lines = [" ".join(words[k : k + 6]) for k in range(0, 240, 6)]
        return ("\nread more\n" if i == 999 and repeated == "lines" else "\n").join(lines)

    rows = [(i, text(i), "en", "s") for i in [*range(120), 999]]
    got = {row.doc_id: row for row in judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not got[999].kept and not got[999].base_failed
    assert all(got[i].kept for i in range(120))


def brute_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    left, open_sources, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > 2 * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_sources}
        for s in full:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
        open_sources -= full
    return targets


def test_mix_meets_targets_and_repeats(spark, empty):
    rows = [(i, "w " * (1 + i % 37), [None, "a", "b", "c", "é"][0 if i % 50 == 0 else 1 + (i % 9) // 3 + (i % 90 == 1)]) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "zero")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(table).collect()
    source = {row[0]: row[2] for row in rows}
    sizes, taken = Counter(), Counter()
    for row in got:
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    targets = brute_targets(dict(sizes))
    for row in got:
        assert row.source_size == sizes[source[row.doc_id]]
        assert row.target == pytest.approx(targets[source[row.doc_id]])
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 1 for s in sizes)
    assert sorted(got) == sorted(mix_sources(table.repartition(5)).collect())
    assert mix_sources(empty).isEmpty()


PAGE = """<html><head><title>T</title></head><body><div id="cookie-notice">We use cookies on this site for many good reasons.</div>
<nav><a>Home</a></nav><div class="content"><h2>A title</h2><p>First  paragraph &amp; more, long enough to be the text of an article.</p>
<div class="ad-slot">Buy</div><script>var a = "</p>";</script><p>The <b>la</b>st &lt;one&gt;.<br>Yes</p></div><div class="sidebar">Other</div>
<section id="comments"><p>A reader's comment that is long enough to look like a paragraph.</p></section><footer>End</footer></body></html>"""


def test_main_text_of_odd_pages(spark):
    assert main_text(PAGE) == "A title First paragraph & more, long enough to be the text of an article. The last <one>. Yes"
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (4, "u", "<p>open <b>tag"), (5, "u", "<nav>only</nav>")]
    got = {row.page_id: (row.text, row.n_chars) for row in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("plain text", 10), 4: ("open tag", 8), 5: ("", 0)}


def test_main_text_keeps_dense_text_outside_marked_elements():
    body = "The body of the article stands in an element of its own, and is long enough to be read as text."
    assert main_text(f'<h1 class="entry-title">Title</h1><div class="text"><p>{body}</p></div>') == f"Title {body}"
    more = body.replace("body", "second part")
    page = f'<p>Log in</p><div class="content"><p>{body}</p></div><p>Top</p><nav>Home</nav><div class="text">{more}</div>'
    assert main_text(page) == f"{body} {more}"


BODY = "<p>The first paragraph of the article, which is long enough to be read as text by itself.</p><p>And a second one.</p>"
BODY_TEXT = "The first paragraph of the article, which is long enough to be read as text by itself. And a second one."


@pytest.mark.parametrize("page", [
    f'<body><div class="layout right-sidebar"><nav>Home</nav><div>{BODY}</div><div class="sidebar">Other</div></div></body>',
    f'<body><form action="/"><input type="hidden" name="state"><div>{BODY}</div><footer>End</footer></form></body>',
    f'<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/a">About us</a></li></ul><div>{BODY}</div>',
    f'<div>{BODY}</div><p>© 2020 Some Company. All rights reserved.</p>',
    f'<div class="page-header"><div class="comments-open"><div>{BODY}</div></div></div>',
])
def test_main_text_of_common_layouts(page):
    assert main_text(page) == BODY_TEXT


@pytest.mark.parametrize("part", ["<a ", "<", "<title>", "<div class='x", '<p "', "<!-", "</", "<nav>", "<a>x</a><li>", "&amp"])
def test_malformed_pages_take_linear_time(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_main_text_of_odd_tables(spark):
    schema = "page_id bigint, url string, html string, id int, text string, n_chars int"
    assert extract_main_text(spark.createDataFrame([], schema)).isEmpty()
    rows = [(1, "u", BODY * 3000, 1, "x", 2), (1, "u", BODY, 1, "x", 2), (1, "u", BODY, 1, "x", 2)]
    got = [row.text for row in extract_main_text(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=len) == [BODY_TEXT, BODY_TEXT, " ".join([BODY_TEXT] * 3000)]


def test_main_text_is_the_article_of_the_test_pages(spark):
    folder = os.path.join(data_root(), "sf0.01")
    pages = {row.page_id: row.html for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in jobs.page_main_texts(spark, folder).collect():
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        plain = re.sub(r"<[^>]*>", "", re.sub(r"</?(?:p|h1|br)\b[^>]*>", " ", article))
        assert row.text == " ".join(html.unescape(plain).split())


def test_packing_is_a_gapless_round_trip(docs, empty):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in texts_of(docs).items():
        ids = whole.encode(text, add_special_tokens=False).ids + [0]
        own = sorted(pieces[i], key=lambda row: row.piece)
        assert [row.start for row in own] == [0, *np.cumsum([row.length for row in own])[:-1]]
        assert all(row.length == 2048 for row in own[1:]) and sum(row.length for row in own) == len(ids)
        for row in own:
            part = np.array(ids[row.start : row.start + row.length], "<u4").tobytes()
            assert zlib.crc32(part) == row.ids_crc32
    for rows in sequences.values():
        rows.sort(key=lambda row: row.offset)
        ends = np.cumsum([row.length for row in rows])
        assert [row.offset for row in rows] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(empty).isEmpty()


def test_packing_fixes_only_what_is_proven():
    assert plan_packing({1948: 1, 1000: 1, 958: 1, 90: 1, 32: 3}).sequences == 2


def test_very_long_white_space_has_the_ids_of_the_tokenizer_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    text = "a" + " " * 2_000_000 + "b <|endoftext|>"
    assert ByteBpe(spec).ids(text).tolist() == Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(12))
def test_packing_plan_is_close_to_the_least(seed):
    rnd = random.Random(seed)
    counts = Counter(rnd.randrange(1, 101 if seed % 2 else 40) for _ in range(rnd.randrange(1, 400)))
    plan = plan_packing(dict(counts), 100)
    assert plan.used == dict(counts)
    least = max(-(-sum(n * c for n, c in counts.items()) // 100), sum(c for n, c in counts.items() if n > 50))
    assert plan.sequences <= 1.05 * least + 1


def test_line_quality_on_held_out_documents(spark, docs, empty):
    folder = os.path.join(data_root(), "sf0.01")
    table, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_quality(table, labels)
    truth = {row.doc_id: row.quality for row in labels.collect()}
    rows = [row for row in score_quality(table, model).collect() if row.held_out and row.doc_id in truth]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    assert np.mean([row.predicted == truth[row.doc_id] for row in rows]) > 0.95
    odd = {row.doc_id: row.score for row in score_quality(docs, model).collect()}
    assert len(odd) == docs.count() and odd[3] == odd[4] == odd[5] == 0 and all(0 <= score <= 1 for score in odd.values())
    kept = keep_good(docs, model)
    assert kept.schema == docs.schema and {row.doc_id for row in kept.collect()} == {i for i, score in odd.items() if score >= 0.5}
    assert score_quality(empty, learn_quality(empty, labels)).isEmpty()


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(8)
    sizes, bond = np.array([4, 0, 1, 6]), 0.7
    evidence = rng.normal(size=sizes.sum())
    good, agree = marginals(evidence, sizes, bond)
    expected, together = [], 0.0
    for own in np.split(evidence, np.cumsum(sizes)[:-1]):
        ways = np.array(list(itertools.product([0, 1], repeat=len(own)))).reshape(2 ** len(own), len(own))
        same = (ways[:, 1:] == ways[:, :-1]).sum(1)
        weight = np.exp(ways @ own + bond * same)
        expected += list(weight @ ways / weight.sum())
        together += weight @ same / weight.sum()
    assert np.allclose(good, expected) and np.isclose(agree, together)


def test_bad_lines_late_in_a_text_are_learned_from(spark):
    # Made-up documents that differ only after their sixtieth line.
    clean = lambda seed, n: [" ".join(prose(seed * 1000 + k, 9)) + "." for k in range(n)]
    rows = [(i, "\n".join(clean(i, 60) + (clean(500 + i, 60) if i % 2 else ["!!! BUY NOW $$$ WIN !!!"] * 60)), i % 2) for i in range(90)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = learn_quality(table.drop("quality"), table.drop("text"))
    lines = spark.createDataFrame([(0, "!!! BUY NOW $$$ WIN !!!"), (1, "\n".join(clean(7, 5)))], "doc_id bigint, text string")
    score = {row.doc_id: row.score for row in score_quality(lines, model).collect()}
    assert score[0] < 0.45 and score[1] > 0.5


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 8)).round(2)
    data[50:150] = data[50]  # a third of all vectors are the same
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(401, [9.0] * 9), (460, [9.0] * 3)]  # of another length than most
    rows += [(400, None), (420, [float("nan")] * 8), (440, [None] * 8), (460, [float("inf")] * 8), (None, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    from pyspark.sql import functions as F

    got = [tuple(row) for row in top_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
    whole = np.floor(64 * data)
    expected = []
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        others = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:20]
        expected += [(query, rank + 1, i, int(scores[i])) for rank, i in enumerate(others)]
    assert got == expected
    few = top_neighbours(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert top_neighbours(table.filter("vec_id < 0"), F.col("vec_id") == 0).isEmpty()


def test_fixity_audit_finds_exactly_the_damage(spark, scratch):
    rows = [(i, f"http://a/{i}", None if i == 5 else f"<p>{i}</p>\r\n\r\n" + "é" * (i * 37 % 5000)) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(2)
    # Deliberately corrupted copies, made up for the test: one changed, one longer.
    rotten = spark.createDataFrame([(i, u, {17: "<q>", 350: (h or "") + "!"}.get(i, h)) for i, u, h in rows], pages.schema).coalesce(2)
    write_archive(pages, f"{scratch}/kept")
    write_archive(rotten, f"{scratch}/replica")
    kept, replica = read_archive(spark, f"{scratch}/kept"), read_archive(spark, f"{scratch}/replica")
    assert kept.count() == 400 and kept.filter("not sound").isEmpty()
    found = audit_replicas(kept, replica).collect()
    assert sorted((row.uri, row.status) for row in found) == [("http://a/17", "changed"), ("http://a/350", "changed")]
    assert audit_replicas(kept, kept).isEmpty()
    lost = audit_replicas(kept, replica.filter("uri not in ('http://a/40', 'http://a/17', 'http://a/350')")).collect()
    assert sorted((row.uri, row.status) for row in lost) == [(f"http://a/{i}", "missing") for i in (17, 350, 40)]


def test_fixity_audit_of_damaged_files(spark, scratch):
    records = [
        f"WARC/1.0\r\nWARC-Record-ID: <r{i}>\r\nWARC-Target-URI: u{i}\r\nContent-Length: {n}\r\n\r\n".encode() + bytes(x % 251 for x in range(i, i + n)) + b"\r\n\r\n"
        for i, n in ((i, 500 + i) for i in range(300))
    ]
    members = [gzip.compress(record) for record in records]
    # Deliberately corrupted files, made up for the test.
    flipped, cut = list(members), b"".join(members)
    flipped[120] = members[120][:-6] + bytes([members[120][-6] ^ 1]) + members[120][-5:]
    files = {
        "kept": b"".join(members), "flipped": b"".join(flipped), "cut": cut[: -len(members[-1]) // 2],
        "one-member": gzip.compress(b"".join(records)), "plain": b"".join(records), "empty": b"",
    }
    for name, content in files.items():
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/CC-MAIN-0001.warc.gz", "wb") as file:
            file.write(content)
    read = {name: read_archive(spark, f"{scratch}/{name}") for name in files}
    audit = lambda name: [(row.record_id, row.status) for row in audit_replicas(read["kept"], read[name]).collect()]
    assert read["kept"].count() == 300
    assert audit("flipped") == [("<r120>", "unreadable")]
    assert audit("cut") == [("<r299>", "unreadable")]
    assert audit("one-member") == audit("plain") == []
    assert len(audit("empty")) == 300 and read["empty"].isEmpty()


def test_licenses_exact_and_misspelled(spark, empty):
    rows = [
        (0, None), (1, ""), (2, "CC-BY and cc.by, General\nPublic License. All rights reserved"),
        (3, "It is licenced under the Apache Licence, Version 2.0 here"), (4, "éall rights reserved"),
        (5, "cc"), (6, "by the way"), (7, "Released under teh MIT License."),
    ]
    got = {row.doc_id: row for row in license_labels(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word) == (11, 4, 0, 8)
    assert got[2].base_labels == got[2].labels == "cc-by,gpl,reserved"
    assert got[3].labels == "apache-2.0" and got[3].n_base == 0 and got[3].first_word is None and 0.9 < got[3].score < 1
    assert got[7].labels == "mit"
    assert all(got[i].labels == "" and got[i].score == 0 for i in (0, 1, 4, 5, 6))
    assert license_labels(empty).isEmpty()


def test_neighbouring_licenses_are_told_apart(spark):
    texts = {
        "Released under the BSD license": "", "released under the GPL license": "", "Relesed under teh MIT License": "mit",
        "licensed under CC BY 4.0": "cc-by", "licensed under CC BY-SA": "cc-by", "licenced under CC BY-NC": "cc-by,cc-by-nc",
        "Mozilla Public License version 1.1": "", "Mozila Public Licence version 2.0": "mpl-2.0",
        "Licensed under the Apache License, Version 1.1": "", "Licenced under the Apache License Version 2.0": "apache-2.0",
    }
    got = license_labels(spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")).collect()
    assert {row.doc_id: row.labels for row in got} == texts
