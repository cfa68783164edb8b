"""Personal data in texts: found by rules and by boosted trees.

E-mail addresses, IP addresses, card numbers and international phone numbers
in their plain form follow strict rules and are always taken. Beyond them,
generous generators propose overlapping spans (numbers in any grouping,
spelled-out addresses, long keys); boosted trees judge each proposal by its
format and the words before it, and a threshold calibrated on held-back
examples selects those to redact.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm import boosting
from airprox.llm.texts import annotate, unused
from airprox.llm.words import byte_table

#: Kinds in the order used for spans that start together.
KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin at the start of a run of digits; saying so keeps
# the search linear in texts with very long numbers.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORTH_A_LOOK = byte_table(b"0123456789@")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _emails(text: str) -> list[Span]:
    """Matches of ``local@label.label...``, taken from each ``@`` outwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        if at >= free:
            start = free + len(text[free:at].rstrip(_LOCAL))
            match = _DOMAIN.match(text, at) if start < at else None
            if match:
                found.append(("email", start, match.end()))
            free = match.end() if match else at + 1
        at = text.find("@", at + 1)
    return found


def plain_spans(text: str) -> list[Span]:
    """Spans that follow the strict rules, per kind from left to right."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


# --- proposals beyond the rules ----------------------------------------------

_PROPOSALS = (
    ("email", re.compile(r"\b[A-Za-z0-9]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]{1,63})+")),
    ("phone", re.compile(r"(?<![0-9])(?:\+|\()?[0-9](?:[ ()./-]{0,3}[0-9]){6,16}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[ ._/-]{0,2}[0-9]{2,6}){2,4}(?![0-9])")),
    ("secret", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}+")),
)
_CUES = tuple(
    re.compile(words)
    for words in (
        r"phone|tel\b|tel\.|call|mobile|fax",
        r"card|visa|credit|account|pay",
        r"token|key|secret|passw|auth",
        r"mail|contact|write to",
        r"page|version|order|date|isbn|item|build|commit|article",
        r"[=:]\s*[\"']?$",
        r"[$€£]\s*$",
    )
)


def features(text: str, span: Span) -> list[float]:
    """Format of the span and cues in the words before it."""
    kind, start, end = span
    value = text[start:end]
    digits = _digits(value)
    groups = re.findall(r"[0-9]+", value)
    before = text[max(0, start - 24) : start].lower()
    return [
        float(KINDS.index(kind)),
        len(value),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        len(set(value) - set("0123456789")),
        len(set(value)) / len(value),
        sum(c.isalpha() for c in value),
        float(value[0] == "+"),
        float("(" in value),
        float("/" in value or "." in value),
        float(luhn(digits)) if digits else 0.0,
        *(float(bool(cue.search(before))) for cue in _CUES),
    ]


def proposals(text: str) -> list[Span]:
    return [(kind, *m.span()) for kind, pattern in _PROPOSALS for m in pattern.finditer(text)]


# Forms of values: # stands for a digit, ^ for a hexadecimal digit and * for a
# letter or digit. All values made from them are invented.
_PERSONAL = {
    "phone": ["(###) ###-####", "0### #######", "###-###-####", "###.###.####", "00## ## #### ####", "+##/###/######"],
    "card": ["####.####.####.####", "####  ####  ####  ####", "####/####/####/####", "####_####_####_####"],
    "secret": ["^" * 40, "*" * 24, "^" * 32],
    "email": ["****** (at) ****** (dot) com", "**** [at] ***** [dot] org"],
}
_HARMLESS = [
    "####-##-##", "##/##/####", "####-##-## ##:##", "##.##.####", "### ### ###", "#,###,###", "#######", "########",
    "###-#-##-######-#", "####-####", "#.##.###.####", "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    "section-#-of-the-handbook", "release-notes-for-version-#", "############", "#### #### ####",
]
_BEFORE = {
    "phone": ["phone ", "tel. ", "call me at ", "mobile: ", "", "fax "],
    "card": ["card ", "visa ", "credit card: ", "account ", "pay with ", ""],
    "secret": ['token = "', "api_key: ", "secret=", 'password = "', "auth key "],
    "email": ["mail ", "contact ", "", "write to "],
    "": ["page ", "order ", "date ", "version ", "isbn ", "commit ", "item ", "build ", "", "", "$", "on "],
}


def _filled(form: str, rng: np.random.Generator) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    sets = {"#": "0123456789", "^": "0123456789abcdef", "*": letters + "0123456789"}
    return "".join(sets[c][rng.integers(len(sets[c]))] if c in sets else c for c in form)


@dataclass
class Detector:
    """Trees and the score from which a proposal is taken."""

    trees: boosting.BoostedTrees
    threshold: float

    def choose(self, text: str, taken: list[Span]) -> list[Span]:
        """The proposals to redact, best first, that touch neither ``taken``
        spans nor each other."""
        found = proposals(text)
        if not found:
            return []
        scores = self.trees.probability(np.array([features(text, s) for s in found]))
        chosen, used = [], _Cover([s[1:] for s in taken])
        for k in np.argsort(-scores, kind="stable"):
            if scores[k] >= self.threshold and used.add(*found[k][1:]):
                chosen.append(found[k])
        return chosen


class _Cover:
    """Disjoint stretches of a text, for checking new ones against."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.characters: set[int] = set()
        for start, end in spans:
            self.characters.update(range(start, end))

    def add(self, start: int, end: int) -> bool:
        if any(i in self.characters for i in range(start, end)):
            return False
        self.characters.update(range(start, end))
        return True


def fit_detector(examples: int = 3000, precision: float = 0.98, seed: int = 1) -> Detector:
    """Fit on ``examples`` invented values in typical surroundings, half of
    them personal. A fifth is held back to set the threshold at which
    ``precision`` of the taken proposals are personal."""
    rng = np.random.default_rng(seed)
    x, y = [], []
    for i in range(examples):
        kind = list(_PERSONAL)[rng.integers(len(_PERSONAL))] if i % 2 else ""
        forms = _PERSONAL[kind] if kind else _HARMLESS
        value = _filled(forms[rng.integers(len(forms))], rng)
        before = "so they said " + _BEFORE[kind][rng.integers(len(_BEFORE[kind]))]
        text = f"{before}{value} and then"
        for span in proposals(text):
            if span[1] < len(before) + len(value) and span[2] > len(before):
                x.append(features(text, span))
                y.append(float(span[0] == kind))
    x, y = np.array(x), np.array(y)
    held = np.arange(len(y)) % 5 == 0
    trees = boosting.fit(x[~held], y[~held])
    return Detector(trees, boosting.threshold_for(trees.probability(x[held]), y[held], precision))


# --- over a table -------------------------------------------------------------

SPANS = "spans array<struct<kind: string, start: long, end: long, plain: boolean>>, redacted string"


def find_personal_data(
    docs: DataFrame,
    detector: Detector,
    text: str = "text",
    keep: list[str] | None = None,
    into: str = "personal",
    redact: bool = False,
) -> DataFrame:
    """Spans of personal data in every text, as a struct ``into``.

    ``into.spans`` lists kind, start and end (code points, end exclusive) by
    start and kind; ``plain`` marks those found by the strict rules, which
    may overlap. With ``redact``, ``into.redacted`` is the text with every
    stretch of spans replaced by its kind in brackets, otherwise null. A null
    text has no spans and stays null. One row per input row.
    """

    def make():
        def one(t: np.ndarray | None) -> tuple:
            if t is None:
                return [], None
            raw = t.tobytes()
            if not _WORTH_A_LOOK[t].any() and b"at)" not in raw and b"at]" not in raw:
                return [], raw.decode() if redact else None
            whole = raw.decode()
            plain = plain_spans(whole)
            added = detector.choose(whole, plain)
            rows = [(*s, True) for s in plain] + [(*s, False) for s in added]
            rows.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            spans = [dict(zip(("kind", "start", "end", "plain"), s)) for s in rows]
            return spans, _redacted(whole, rows) if redact else None

        return lambda texts: [one(t) for t in texts]

    return annotate(docs, text, docs.columns if keep is None else keep, into, SPANS, make)


def _redacted(text: str, spans: list[tuple]) -> str:
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame, detector: Detector, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The same rows with personal data replaced in ``text``, and its length
    in ``n_chars`` where there is such a column."""
    m = unused(docs, "personal")
    found = find_personal_data(docs, detector, text, into=m, redact=True).withColumn(text, F.col(f"{m}.redacted"))
    if n_chars in docs.columns:
        found = found.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return found.drop(m)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
