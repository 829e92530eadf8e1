"""Tokenizer alignment, collocations and quality rules against brute-force versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludus.llm import alignment, collocations, rules
from ludus.llm.bpe import byte_characters

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


# --- Tokenizer alignment -------------------------------------------------------------------

def aligned_by_hand(rows, folder):
    """The alignment of (doc_id, text) rows from the libraries' ids of whole texts, byte by byte."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, FIRST))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND))
    byte, documents, count = byte_characters(), [], Counter()
    for doc_id, text in rows:
        raw = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelt = [[bytes(byte[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(s) != raw for s in spelt):
            documents.append((doc_id, [], [], [], []))
            continue
        # The token at each byte, on either side; a link for each different pair of them.
        owner = [[i for i, token in enumerate(s) for _ in token] for s in spelt]
        links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(*owner, strict=True))]
        ends = sorted(set(np.cumsum([len(t) for t in spelt[0]]).tolist()) & set(np.cumsum([len(t) for t in spelt[1]]).tolist()))
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(o[start:end])) for ids, o in zip((a, b), owner, strict=True)))
            start = end
        documents.append((doc_id, a, b, groups, links))
        count.update(set(links))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [(doc_id, len(a), len(b), len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), ";".join(groups))
            for doc_id, a, b, groups, links in documents]


def order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def mixed_texts():
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "the", "ing", "é", "漢", "😀", ".", "'s", "12", "\r", "▁", "\x1c", "　", "\x85",
             "<s>", "<|endoftext|>", "<0x41>", "\x00", "ﬁ", "\xa0", ");"]
    return [(i, "".join(draw.choice(parts) for _ in range(draw.randrange(25)))) for i in range(400)]


@pytest.mark.parametrize("part_pairs", [alignment.PART_PAIRS, 200])
def test_alignment_equals_brute_force(spark, mixed_texts, tokenizers_dir, monkeypatch, part_pairs):
    monkeypatch.setattr(alignment, "PART_PAIRS", part_pairs)
    df = spark.createDataFrame(mixed_texts, "doc_id long, text string")
    assert order(alignment.align_documents(df, FIRST, SECOND).collect()) == order(aligned_by_hand(mixed_texts, tokenizers_dir))


def test_alignment_of_odd_documents(spark, odd_documents, tokenizers_dir):
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    assert order(alignment.align_documents(odd_documents, FIRST, SECOND).collect()) == order(aligned_by_hand(rows, tokenizers_dir))
    assert alignment.align_documents(odd_documents.limit(0), FIRST, SECOND).count() == 0


def test_perfect_hash_is_minimal_and_total():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 50_000))
    assert sorted(alignment.PerfectHash(keys).slots(keys).tolist()) == list(range(len(keys)))


# --- Collocations --------------------------------------------------------------------------

def phrases_by_hand(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * often[part]}
        scored = []
        for p, a in often.items():
            if p not in held:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, phrase.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def chatter():
    draw = random.Random(3)
    words = ["New", "york", "city", "the", "of", "a", "x\x01", "x", "é", "\x1c"]
    ends = [" "] * 8 + [", ", "\n", "\t", ".", "  "]
    text = lambda: "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(60)))
    return [(draw.choice(["en", "de", None, "und"]), text()) for _ in range(150)] + [("en", None), ("fr", ""), ("en", "new york " * 3000)]


@pytest.mark.parametrize(("part_words", "batch"), [(collocations.PART_WORDS, collocations.BATCH_PHRASES), (5, 100)])
def test_collocations_equal_brute_force(spark, chatter, monkeypatch, part_words, batch):
    monkeypatch.setattr(collocations, "PART_WORDS", part_words)
    monkeypatch.setattr(collocations, "BATCH_PHRASES", batch)
    df = spark.createDataFrame(chatter, "lang string, text string").select("*", F.lit(1).alias("word"), F.lit(1).alias("ids"))
    assert order(collocations.collocations(df, least=5, top=40).collect()) == order(phrases_by_hand(chatter, 5, 40))


def test_collocations_of_nothing(spark, odd_documents):
    assert collocations.collocations(odd_documents.limit(0)).count() == 0
    rows = [(r.lang, r.text) for r in odd_documents.select("lang", "text").collect()]
    assert order(collocations.collocations(odd_documents).collect()) == order(phrases_by_hand(rows, 10, 2000))


def test_permutation_can_be_undone():
    draw = np.random.default_rng(2)
    first, rest = draw.integers(0, 1 << 32, 1000, np.uint64), draw.integers(0, 1 << 63, 1000, np.uint64)
    back = collocations.restored(*collocations.permuted(first, rest))
    assert (back[0] == first).all() and (back[1] == rest).all()


# --- Quality rules -------------------------------------------------------------------------

def figures_by_hand(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_rule_figures_equal_brute_force(spark, odd_documents, mixed_texts):
    draw = random.Random(4)
    texts = [t for _, t in mixed_texts] + [" ".join(draw.choice("ab|") for _ in range(draw.randrange(30))) for _ in range(100)]
    texts += [r.text for r in odd_documents.select("text").collect()]
    df = spark.createDataFrame([(i, "h", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rules.document_rules(df).collect()}
    assert got == {i: figures_by_hand(t) for i, t in enumerate(texts)}


def test_a_bad_host_takes_its_documents_along(spark):
    # Made-up texts: prose of different words, and junk full of symbols.
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    junk = lambda i: " ".join(f"##{i}x{k}" for k in range(60))
    rows = [(i, "good", prose(i)) for i in range(200)] + [(i, "bad", junk(i)) for i in range(1000, 1090)]
    rows += [(i, "bad", prose(i)) for i in range(1090, 1100)] + [(2000, "new", junk(2000)), (2001, "new", prose(2001)), (2002, None, prose(2002))]
    judged = {r.doc_id: r for r in rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert len(judged) == len(rows)
    assert all(judged[i].kept for i in range(200)) and not any(judged[i].kept for i in range(1000, 1100))
    # One bad document of two doesn't condemn a host: the prior holds its rate down.
    assert judged[2001].kept and judged[2002].kept and not judged[2000].kept
    assert 0.3 < judged[2001].host_rate < 0.5


def test_rules_keep_every_row(spark, odd_documents):
    assert rules.judge_documents(odd_documents).count() == odd_documents.count()
    assert rules.judge_documents(odd_documents.limit(0)).count() == 0
