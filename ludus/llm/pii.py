"""Personal data in texts, in plain and in disguised form, with offsets into the source text.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they stand.  For
disguised ones a chain of transducers rewrites the text (look-alike letters, invisible
characters, spelled digits, "at" and "dot") and keeps for every character where it came
from; identifiers found in the rewritten text are mapped back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ludus.llm.common import replace_column
from ludus.llm.words import texts_of

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("plain", T.BooleanType())]))

LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats and the look-behind keep the search linear on long runs of one character.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, each before the Latin letter it looks like.
LOOK_ALIKES = ("аa еe оo рp сc уy хx іi ѕs јj ԁd һh ԛq ԝw ѵv ɡg ıi İI АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ІI ЅS ЈJ "
               "οo νv ρp ιi κk ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX")
LETTERS = {ord(pair[0]): pair[1] for pair in LOOK_ALIKES.split()} | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff\xad"
DISGUISED = re.compile("[" + "".join(map(chr, LETTERS)) + INVISIBLE + "]")
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGITS) + ")"
_GAP = r"(?:[ ,-]{1,2}(?:(?:dot|point)[ ])?)"
# These are used on texts in lower case.  The first one is a quick look for the second.
DIGIT_PAIR = re.compile(rf"{_DIGIT}{_GAP}(?:{_DIGIT}|[0-9])")
SPELLED = re.compile(rf"\b(?:plus[ ])?{_DIGIT}(?:{_GAP}(?:{_DIGIT}|[0-9]+)\b){{3,}}")
SPELLED_PART = re.compile(rf"(plus)|({_DIGIT})|(dot|point)|([0-9])|[ ,-]+")
BRACKETED = re.compile(r"[\[({<]\s{0,3}(?:(at|@)|dot|\.)\s{0,3}[\])}>]\s{0,3}")
# Without brackets "at" and "dot" are common words: they count only in a whole address that
# ends in a country-code domain or a common generic one.
TOP_DOMAINS = """
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz
    ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr
    ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it
    je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly
    ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om
    pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz
    tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
    com org net edu gov mil int info biz name pro aero asia cat coop jobs mobi museum post tel travel
    academy agency app art bank blog careers center chat church cloud club codes community company consulting design dev
    digital education email energy engineering events expert finance foundation fun games global group guru health help
    host icu institute international law legal life link live ltd management marketing media network news ngo one online
    ong page partners photography press school science services shop site social software solutions space store studio
    support systems team tech technology today tools top training university ventures video vip website wiki work works
    world xyz zone
    africa amsterdam bayern berlin brussels cologne hamburg istanbul koeln london melbourne moscow nyc paris quebec
    scot swiss sydney tokyo vegas vlaanderen wales wien""".split()
# "look at the dot in the middle" has the shape of an address too: before an ending that is a
# common word, these words are no domain.
COMMON_WORDS = "am as at be do in is it me my no so to us help live one post support top work works".split()
ARTICLES = "a an the this that each every any another one your my his her its our their".split()
ADDRESS = re.compile(rf"(?<=[a-z0-9])(?:\s{{1,3}}at\s{{1,3}}(?!(?:{'|'.join(ARTICLES)})\s{{1,3}}dot\s{{1,3}}(?:{'|'.join(COMMON_WORDS)})\b)|@)"
                     rf"[a-z0-9-]{{1,63}}(?:(?:\s{{1,3}}dot\s{{1,3}}|\.)[a-z0-9-]{{1,63}}){{0,5}}"
                     rf"\s{{1,3}}dot\s{{1,3}}(?:{'|'.join(TOP_DOMAINS)})\b"
                     r"|@[a-z0-9-]++(?:\.[a-z0-9-]++)+")
# The words before an "at" that "dot" ties together, last letter first.
_NAME = f"[{re.escape(LOCAL_CHARACTERS)}]++"
NAME_BACKWARDS = re.compile(rf"{_NAME}(?:\s{{1,3}}tod\s{{1,3}}{_NAME})*+")
ADDRESS_PART = re.compile(r"\s+(?:(at)|dot)\s+")


def luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers that stand in the text as they are, in order."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at - len(text[free:at]) + len(text[free:at].rstrip(LOCAL_CHARACTERS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def lowered(text: str) -> str:
    """The text in lower case, as long as before: a letter that would grow stays as it is."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(low := c.lower()) > 1 else low for c in text)


class Rewritten:
    """A text after some of its pieces were replaced, which knows the source of every character."""

    def __init__(self, text: str, edits: Iterator[tuple[int, int, str]]):
        """``edits``: (start, end, new text of at most one character), in order."""
        out, at, size = [], 0, 0
        self.begins, self.sources = [0], [(0, None)]     # from a place on: source place, end if it is one replaced piece
        for start, end, new in edits:
            out += [text[at:start], new]
            size += start - at
            if new:
                self.begins.append(size)
                self.sources.append((start, end))
                size += 1
            self.begins.append(size)
            self.sources.append((end, None))
            at = end
        out.append(text[at:])
        self.text = "".join(out)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the source that became ``start`` to ``end``."""
        first, last = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        begin, whole = self.sources[first]
        begin = begin if whole else begin + start - self.begins[first]
        stop, whole = self.sources[last]
        return begin, whole or stop + end - self.begins[last]


def _spelled(text: str) -> Iterator[tuple[int, int, str]]:
    for run in SPELLED.finditer(text) if DIGIT_PAIR.search(text) else ():
        for m in SPELLED_PART.finditer(text, run.start(), run.end()):
            yield m.start(), m.end(), "+" if m[1] else DIGITS[m[2]] if m[2] else "." if m[3] else m[4] or ""


def _bracketed(text: str) -> Iterator[tuple[int, int, str]]:
    last = 0
    for m in BRACKETED.finditer(text):
        start = m.start()
        while start > max(last, m.start() - 3) and text[start - 1].isspace():
            start -= 1
        last = m.end()
        yield start, last, "@" if m[1] else "."


def _addresses(text: str) -> Iterator[tuple[int, int, str]]:
    last = 0
    for address in ADDRESS.finditer(text) if "dot" in text else ():
        # Read backwards from the "at", no further than the address before: linear in all.
        name = NAME_BACKWARDS.match(text[last:address.start()][::-1])
        last = address.end()
        for m in ADDRESS_PART.finditer(text, address.start() - (name.end() if name else 0), last):
            yield m.start(), m.end(), "@" if m[1] else "."


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of identifiers that only show once disguises are taken off."""
    steps, now = [], text
    if not text.isascii() and DISGUISED.search(text):
        now = text.translate(LETTERS)                    # one character for one
        steps.append(Rewritten(now, ((m.start(), m.end(), "") for m in re.finditer(f"[{INVISIBLE}]", now))))
        now = steps[-1].text
    now = lowered(now)
    for edits in (_spelled, _bracketed, _addresses):
        step = Rewritten(now, edits(now))
        if len(step.begins) > 1:
            steps.append(step)
            now = step.text
    found = []
    for start, kind, end in plain_spans(now) if steps else []:
        for step in reversed(steps):
            start, end = step.source(start, end)
        found.append((start, kind, end))
    return found


def spans(text: str) -> list[dict]:
    """All identifiers of a text by start, then kind; disguised ones unless plain ones cover them."""
    plain = plain_spans(text)
    found = [(*s, True) for s in plain]
    taken, end = [], 0
    for s in plain:     # disjoint stretches that plain identifiers cover
        if s[0] >= end:
            taken.append([s[0], s[2]])
        else:
            taken[-1][1] = max(end, s[2])
        end = taken[-1][1]
    starts = [t[0] for t in taken]
    for s in disguised_spans(text):
        i = bisect_right(starts, s[2] - 1) - 1
        if i < 0 or s[0] < taken[i][0] or taken[i][1] < s[2]:
            found.append((*s, False))
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in sorted(found)]


def find_pii(df: DataFrame, text: str = "text", target: str = "spans") -> DataFrame:
    """Replace the texts by their personal data: an array of (kind, start, end, plain).

    Offsets count code points, the end is exclusive.  A null or empty text has none.
    """
    def make():
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        return lambda column: pa.array([spans(t) for t in texts_of(column)], kind)

    return replace_column(df, text, target, SPANS, make)


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets; of overlapping ones
    the first names the whole stretch."""
    if not text:
        return text
    out, at = [], 0
    for s in spans(text):
        if s["start"] >= at:
            out += [text[at:s["start"]], f"<{s['kind']}>"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]]) if out else text


def mask_pii(df: DataFrame, text: str = "text") -> DataFrame:
    """Mask the personal data of every text in place; null texts stay null."""
    def make():
        return lambda column: pa.array([masked(t) for t in column.to_pylist()], pa.string())

    order = df.columns
    return replace_column(df, text, text, T.StringType(), make).select(*[f"`{c}`" for c in order])
