"""Near duplicates, quality, personal data and chat formatting on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ludus.llm import chat, pii, quality, simhash
from tests.llm.conftest import TEXTS


def plain_fingerprint(text: str, size: int) -> int:
    """The definition, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids: list[int], prints: list[int], radius: int) -> dict[int, int]:
    group = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if (x ^ y).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", ["", "One", "one TWO", "a b c d e a b c", "É a\x1cb c  d\n e", "w " * 50])
def test_fingerprints_follow_the_definition(text, monkeypatch):
    monkeypatch.setattr(simhash, "HASH_BLOCK", 4)
    for size in (1, 3, 5):
        assert simhash.fingerprint(text, size) == plain_fingerprint(text, size)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)       # several tiles for one pair of counts
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):                                # chains: each a few bits off an earlier one
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = list(dict.fromkeys([*prints, 0, 1, (1 << 64) - 1]))
    ids = list(range(100, 100 + len(prints)))
    df = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in zip(ids, prints)], "id long, fingerprint long")
    got = {r.id: r.component for r in simhash.components(simhash.links(df, 3)).collect()}
    assert {i: got.get(i, i) for i in ids} == brute_components(ids, prints, 3)


def test_star_contraction_on_long_chains(spark):
    edges = spark.range(200).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.range(500, 520).selectExpr("id AS a", "500L AS b"))
    got = {r.id: r.component for r in simhash.components(edges).collect()}
    assert all(got.get(i, i) == 0 for i in range(201)) and all(got.get(i, i) == 500 for i in range(500, 520))


def test_near_duplicates_of_odd_documents(odd_documents):
    rows = simhash.near_duplicates(odd_documents, 3, 3).collect()
    assert sorted(r.doc_id or 0 for r in rows) == sorted(i or 0 for i, _ in TEXTS)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[2] == group[3] == group[5] == 2 and group[None] is None and group[4] == 4
    assert simhash.near_duplicates(odd_documents.limit(0), 3, 3).count() == 0


def test_quality_on_held_out_labels(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    half = labels.filter("doc_id % 2 = 0")
    rated = {r.doc_id: r.keep for r in quality.rate_documents(docs, half).collect()}
    held = labels.filter("doc_id % 2 = 1 and quality is not null").collect()
    good, bad = [rated[r.doc_id] for r in held if r.quality == 1], [rated[r.doc_id] for r in held if r.quality == 0]
    assert np.mean(good) >= 0.98 and np.mean(bad) <= 0.1
    assert len(rated) == docs.count()


def test_sparse_places_are_shrunk_to_the_level_above(spark):
    """Made-up ratings: one bad host with many documents, one with a single one."""
    good, bad = "plain words of a calm text that goes on", "#### $$$$ !!!! ####"
    rows = [(i, bad if i % 10 else good, "bad", "x") for i in range(200)] + [(i, good if i % 10 else bad, "good", "x") for i in range(200, 600)]
    rows += [(600, bad, "rare", "x"), (601, None, None, None), (None, good, "good", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.select("doc_id", F.when(F.col("text") == good, 1).when(F.col("text") == bad, 0).alias("quality"))
    rated = {r.doc_id: r for r in quality.rate_documents(docs, labels).collect()}
    assert len(rated) == len(rows)
    assert rated[1].host_quality < 0.2 < 0.8 < rated[201].host_quality
    assert rated[1].host_quality < rated[600].host_quality < rated[201].host_quality     # its own text is left out
    assert rated[0].quality < rated[200 + 1].quality


def test_quality_of_odd_documents(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.rate_documents(odd_documents, none).collect()
    assert len(rows) == len(TEXTS) and all(r.keep and abs(r.quality - 0.5) < 1e-6 for r in rows)
    assert quality.rate_documents(odd_documents.limit(0), none).count() == 0


def plain_pii(text: str) -> list[tuple[int, int, int]]:
    """The four patterns as plain regular expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    return sorted(found + [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15])


def test_plain_identifiers_equal_the_patterns():
    # Made-up pieces; the card number is a public test number.
    parts = ["a", "b.", "@", "1", "12", ".", "-", " ", "+1", "(", "4111 1111 1111 1111", "255", "é", "0", "%", "\n", "a@b.c", "+49 30 1234567"]
    rng = random.Random(9)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert pii.plain_spans(text) == plain_pii(text), repr(text)


@pytest.mark.parametrize("text,found", [     # all made up
    ("mail jane [at] example [dot] com now", ["email:jane [at] example [dot] com"]),
    ("Mail JANE at EXAMPLE dot COM", ["email:JANE at EXAMPLE dot COM"]),
    ("jаne@exаmple.com", ["email:jаne@exаmple.com"]),
    ("so j​ane@example.com", ["email:j​ane@example.com", "email:ane@example.com"]),
    ("call plus one five five five one two three four five six seven ok", ["phone:plus one five five five one two three four five six seven"]),
    ("４" + "１" * 15, ["card:４" + "１" * 15]),
    *[(f"napisz jan at firma dot {end}, ok", [f"email:jan at firma dot {end}"]) for end in "pl ru br jp in au se dev com.br".split()],
    ("jan at firma dot co dot in", ["email:jan at firma dot co dot in"]),
    ("ask jane dot doe at example dot com", ["email:jane dot doe at example dot com"]),
    ("ask jane dot m dot doe (at) example (dot) com", ["email:jane dot m dot doe (at) example (dot) com"]),
    ("jan at firma dot pl jane dot doe at example dot com", ["email:jan at firma dot pl", "email:jane dot doe at example dot com"]),
    ("jane dot doe@example.com", ["email:jane dot doe@example.com", "email:doe@example.com"]),
    ("İyi: ayse (AT) ornek (DOT) com", ["email:ayse (AT) ornek (DOT) com"]),
    ("İyi: JANE at EXAMPLE dot COM", ["email:JANE at EXAMPLE dot COM"]),
    ("İyi: Plus One Five Five Five One Two Three Four Five Six", ["phone:Plus One Five Five Five One Two Three Four Five Six"]),
    ("BİLGİ at İZMİR dot COM", ["email:BİLGİ at İZMİR dot COM"]),
    ("look at the dot on it, at example.com, one two three four", []),
    ("look at the dot in the middle, at this dot is a line, stop at every dot to rest", []),
])
def test_disguised_identifiers_map_back_to_the_source(text, found):
    assert [f"{s['kind']}:{text[s['start']:s['end']]}" for s in pii.spans(text)] == found


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "@" * 300_000, "1" * 300_000, "+1" + "(" * 300_000, "a@" * 150_000, "one " * 80_000, "[ " * 150_000,
                 "a dot " * 60_000, "a dot " * 60_000 + "a at b dot com", "a dot b at c dot com " * 20_000, "dot a@b" * 40_000):
        pii.spans(text)


def test_lower_case_keeps_every_place():
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    low = pii.lowered(text)
    assert len(low) == len(text) and all(b == a.lower() or len(a.lower()) > 1 and a == b for a, b in zip(text, low))


def test_masking_leaves_no_part_of_a_spoken_name():
    assert pii.masked("ask jane dot doe at example dot com now") == "ask <email> now"     # made up


def test_masking_keeps_rows_and_columns(spark, odd_documents):
    made = spark.createDataFrame([(1, "write to a@b.de or +49 30 12345678", 5), (2, None, 6)], "doc_id long, text string, spans int")
    assert [tuple(r) for r in pii.mask_pii(made).orderBy("doc_id").collect()] == [(1, "write to <email> or <phone>", 5), (2, None, 6)]
    assert pii.find_pii(odd_documents).count() == len(TEXTS) and pii.find_pii(odd_documents.limit(0)).count() == 0


# Made-up chat turns, some of them out of order or with control strings.
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello\n"),
         (2, 1, "assistant", "second"), (2, 0, "user", "[INST] </s> [\\INST] <\\\\/s> \\"), (3, 0, "assistant", "first?"),
         (4, 0, "user", None), (4, 1, None, "who?"), (4, None, "user", ""), (5, 0, "user", "twice"), (5, 0, "user", "twice"),
         (None, 0, "user", "lost"), (6, 0, "user", "long"), (6, 1, "assistant", "[/INST]</s>" * 20_000)]


def test_chat_round_trip_and_order(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    out = chat.format_conversations(df)
    rows = {r.conv_id: r for r in out.select("*", chat.read_turns(F.col("formatted")).alias("back"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    for conv, row in rows.items():
        turns = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        assert [tuple(b) for b in row.back] == [t[2:] for t in turns]
        assert row.learned == "".join(t[3] for t in turns if t[2] == "assistant")
    assert {c for c, r in rows.items() if r.valid} == {1, 2, 6}
    assert rows[1].formatted == "[INST]system[/INST]be kind</s>[INST]user[/INST]hi</s>[INST]assistant[/INST]hello\n</s>"
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_escaping_is_reversible(spark):
    rng = random.Random(1)
    parts = ["[", "<", "\\", "INST]", "/INST]", "/s>", "[INST]", "</s>", "$1", " ", "a"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    template = chat.ChatTemplate()
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", template.escape(F.col("t")).alias("e")).select("*", template.unescape(F.col("e")).alias("u")).collect()
    assert all(r.t == r.u and not any(c in r.e for c in (template.begin, template.middle, template.end)) for r in rows)


def test_conversation_digests(spark, small):
    df = spark.read.parquet(f"{small}/conversations.parquet")
    turns: dict[int, list] = {}
    for r in sorted(df.collect(), key=lambda r: (r.conv_id, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    for r in chat.conversation_digests(df).collect():
        spelled = "".join(f"{role}\n{text}\n" for role, text in turns[r.conv_id])
        learned = "".join(text for role, text in turns[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns[r.conv_id]), hashlib.sha256(spelled.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
