"""Source divergence, token alignment and personal data against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer
from marquee.llm.alignment import align_vocabularies
from marquee.llm.divergence import source_divergence
from marquee.llm.personal_data import find_personal_data, mask_personal_data, personal_data_digest, personal_spans

DOCS = "doc_id bigint, text string, lang string, source string, id string, n bigint, term string, value int"


def brute_divergence(rows: list[tuple]) -> set[tuple]:
    gaps = re.compile(r"[\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    by_group, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = Counter(t for t in gaps.split((text or "").translate(lower)) if t)
        by_group[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    found = set()
    for lang, docs in in_docs.items():
        kept = [t for t, n in docs.items() if n >= 30]
        groups = {s: c for (l, s), c in by_group.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        overall = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = {o: sum(abs(p[s][t] - p[o][t]) for t in kept) for o in groups if o != s}
            terms = {t: p[s][t] - overall[t] for t in kept if groups[s][t] and p[s][t] > overall[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, 50)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                found |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


def test_divergence_matches_brute_force(spark):
    rnd, rows = random.Random(1), []
    words = [a + b for a in "abcdeÄßé中" for b in ["x", "Yz", "q", "é", "1w", "-", "", "ö"]] + ["😀", "Ａ"]
    for i in range(900):
        text = " ".join(rnd.choice(words[: 20 + 13 * (i % 5)]) for _ in range(rnd.randrange(40)))
        rows.append((i, text, [None, "", "en", "fr"][i % 4], [None, "", "a", "b:1", "c"][i % 5], "x", 1, "y", 2))
    rows += [(1, None, "fr", "silent", "", 0, "", 0), (1, "only one here", "de", "a", "", 0, "", 0), (2, "", None, "none", "", 0, "", 0)]
    rows += [(3, "long " * 100_000, "en", "a", "", 0, "", 0)]
    got = [tuple(row) for row in source_divergence(spark.createDataFrame(rows, DOCS)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_divergence(rows)
    assert source_divergence(spark.createDataFrame([], DOCS)).isEmpty()


def brute_alignment(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
        ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
        return list(zip([0, *ends], ends))

    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(None)
            continue
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links = [(x, y) for x, (s, e) in zip(a, spans_a) for y, (t, f) in zip(b, spans_b) if max(s, t) < min(e, f)]
        ends = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = [
            ",".join(str(x) for x, (_, e) in zip(a, spans_a) if low < e <= high) + "|" + ",".join(str(y) for y, (_, e) in zip(b, spans_b) if low < e <= high)
            for low, high in zip([0, *ends], ends)
        ]
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [
        (0, 0, 0, 0, 0, 0, "") if x is None else
        (x[0], x[1], len(x[2]), len(x[3]), sum(counts[link] == best[link[1]] for link in x[3]), sum(counts[link] for link in x[3]),
         hashlib.sha256(";".join(x[2]).encode()).hexdigest())
        for x in found
    ]


def test_alignment_matches_brute_force(spark):
    rnd = random.Random(2)
    parts = ["the ", "tokenization", " of", "  ", "\n\n", "é", "中文", "🎉", "<|endoftext|>", "<s>", "Größe", "1234567", "...", "\t", "don't", "\r\n", " a"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "with ▁ inside", "\x00\x01", "<0x41>", "same text", "same text", "a" * 300]
    rows = [(i // 2, text, "", "", "x", 1, "y", 2) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, DOCS).repartition(3)
    got = sorted(tuple(row) for row in align_vocabularies(table).collect())
    assert got == sorted((row[0], *found) for row, found in zip(rows, brute_alignment(texts)))
    assert align_vocabularies(spark.createDataFrame([], DOCS)).isEmpty()


def test_alignment_of_a_very_long_text(spark):
    texts = ["word " * 200_000 + " " * 1_200_000 + "end", "word"]
    got = {row.doc_id: row for row in align_vocabularies(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert got[1].n_links == got[1].n_best == 1 and got[1].count_sum == 200_001
    assert got[0].n_a > 200_000 and got[0].n_links == got[0].n_a + got[0].n_b - got[0].n_groups


def luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def brute_spans(text: str) -> list[tuple[str, int, int]]:
    count = lambda m: sum(c.isdigit() for c in m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= count(m) <= 19 and luhn(m[0])),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, right) in rules.items() for m in re.finditer(pattern, text) if right(m)]


def test_base_spans_match_the_plain_patterns():
    rnd = random.Random(3)
    parts = ["a", "b.c", "@", "_", ".", "-", " ", "+", "1", "23", "255", "256", "0", "4111 1111 1111 1111", "(", ")", "é", "x@y.zz", "\n", "10.0.0.1", "4012888888881881"]
    for _ in range(5_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(25)))
        got = [(s.kind, s.start, s.end) for s in personal_spans(text) if s.kind in ("email", "ip", "card", "phone")]
        assert got == brute_spans(text), text


def test_personal_data_of_odd_documents(spark):
    # Made up for the test: the account, card and social security numbers and the credentials are no one's.
    texts = {
        0: None, 1: "", 2: "é mail a.b@mail.example or +1 (555) 555-0100",
        3: "IBAN GB82 WEST 1234 5698 7654 32 PAID", 4: "account GB82 WEST 1234 5698 7654 33", 5: "Her social security number is 219-09-9999.",
        6: "part 219-09-9999", 7: "password=abcdef123456", 8: "9" * 300_000 + "a" * 300_000 + "@" * 300_000 + "1." * 300_000 + "+" + " " * 300_000,
    }
    rows = [(i, text, "", "", "x", 1, "y", 2) for i, text in texts.items()]
    table = spark.createDataFrame(rows, DOCS)
    got = {row.doc_id: row for row in personal_data_digest(table).collect()}
    assert got[2].spans == "email:7:23,phone:27:44" and (got[2].n_email, got[2].n_phone) == (1, 1)
    assert got[2].base_sha256 == hashlib.sha256(got[2].spans.encode()).hexdigest()
    assert got[3].spans == "iban:5:32" and got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[5].spans == "ssn:30:41" and got[7].spans == "secret:0:21"
    assert all(got[i].spans == "" for i in (0, 1, 4, 6)) and got[8].n_card == 0
    scores = {row.doc_id: [span.score for span in row.spans] for row in find_personal_data(table).collect()}
    assert scores[2][0] == 1.0 and scores[0] == []
    assert {row.doc_id: row.text for row in mask_personal_data(table).collect()}[2] == "é mail [email] or [phone]"
    none = spark.createDataFrame([], DOCS)
    assert personal_data_digest(none).isEmpty() and mask_personal_data(none).isEmpty()


@pytest.mark.parametrize("number, right", [("GB82WEST12345698765432", True), ("DE89370400440532013000", True), ("DE89370400440532013001", False)])
def test_account_checksum(number, right):
    assert any(span.kind == "iban" for span in personal_spans(f"konto {number}")) == right
