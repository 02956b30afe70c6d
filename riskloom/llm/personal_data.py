"""Personal data in texts: fixed rules, and a semi-Markov conditional random field that finds more.

The rules find e-mail and IP addresses, card numbers and international phone numbers.  The field
looks at windows around at-signs and long digit groups.  A window is cut into atoms (runs of
letters, runs of digits, single marks).  Each run of up to MOST_ATOMS atoms is a candidate for
each kind of data, scored by features of the whole span such as its shape, number of digits,
checksum and neighbours.  Dynamic programming picks the boundaries and kinds with the highest
total.  The weights are fitted to what the rules find in a sample, and to the same data written
without what the rules depend on: ``(555) 555-0100`` or ``name (at) example.org``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 20_000  # texts searched for windows to fit the weights
MOST_ATOMS = 24  # longest span the field considers
MOST_REACH = 64  # characters a window extends beyond an at-sign
WIDTH = 1 << 12  # hashed features
UNSEEN = -1.0  # prior weight of a feature: what the examples never had speaks against a span

SPAN = "array<struct<kind: string, start: int, end: int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"@|\(at\)|[0-9](?:[ ().-]{0,3}[0-9]){5,}+")
_ATOM = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = "0246813579"
    return sum(int(d if i % 2 == 0 else twice[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by start and kind; spans of one kind don't overlap."""
    found: list[Span] = []
    after = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        after = max(after, text.rfind("@", after, m.start()) + 1)  # a name has no at-sign
        start = after + len(text[after:m.start()].rstrip(_LOCAL))
        if start < m.start():
            found.append(("email", start, m.end()))
            after = m.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _windows(text: str) -> Iterator[tuple[int, int]]:
    """Places that may hold personal data, without overlaps."""
    low = high = 0
    for m in _CLUE.finditer(text):
        start, end = m.start(), m.end()
        if text[start] in "@(":
            pad = start if text[start] == "@" else max(start - 1, 0)
            before = text[max(0, pad - MOST_REACH):pad]
            start = pad - len(before) + max(before.rfind(" "), before.rfind("\n")) + 1
            skip = end if text[end - 1] == "@" else min(end + 1, len(text))
            end = skip + re.match(r"\S*", text[skip:skip + MOST_REACH]).end()
        else:
            start, end = max(0, start - 2), min(len(text), end + 1)
        if start > high:
            if high > low:
                yield low, high
            low = start
        high = max(high, end)
    if high > low:
        yield low, high


def _kind_of(char: str) -> str:
    return "9" if char.isdigit() else "a" if char.isalpha() else "_" if char.isspace() else char


def _features(span: str, left: str, right: str) -> list[int]:
    """Hashed features of a whole span and the characters beside it."""
    digits = _digits(span)
    exact = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", lambda m: str(len(m.group())), span))
    rough = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", span))
    checked = len(digits) >= 12 and passes_luhn(digits)
    parts = span.split(".")
    address = len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    at = "@" in span or "(at)" in span
    told = ("", f"e{exact}", f"r{rough}", f"d{len(digits)}{'@' * at}", f"c{checked}{len(digits) > 11}{rough == '9'}",
            f"i{address}", f"@{at}{'.' in span[span.find('@'):]}", f"l{_kind_of(left)}{_kind_of(span[0])}{'@' * at}",
            f"t{_kind_of(span[-1])}{_kind_of(right)}{'@' * at}")
    return [zlib.crc32(x.encode("utf-8", "surrogatepass")) % WIDTH for x in told]


def _candidates(window: str, left: str, right: str) -> Iterator[tuple[int, int, list[int]]]:
    """Start, end and features of the spans of ``window`` that could be personal data."""
    atoms = [m.span() for m in _ATOM.finditer(window)]
    around = left + window + right
    for i, (start, _) in enumerate(atoms):
        if not (window[start].isalnum() or window[start] in "+("):
            continue
        digits = 0
        for _, (a, end) in zip(range(MOST_ATOMS), atoms[i:]):
            digits += (end - a) * window[a].isdigit()
            span = window[start:end]
            at = "@" in span or "(at)" in span
            if digits > 19 and not at:
                break
            if window[end - 1].isalnum() and (at or digits >= 4):
                yield start, end, _features(span, around[start - 1 + len(left)] if start or left else " ",
                                            around[end + len(left)] if end + len(left) < len(around) else " ")


@dataclass
class SpanModel:
    """A weight for each hashed feature and kind."""

    weights: np.ndarray

    def spans(self, text: str) -> list[Span]:
        """The best set of spans that don't overlap."""
        found: list[Span] = []
        for low, high in _windows(text):
            ending: dict[int, list[tuple[float, int, str]]] = {}
            for start, end, features in _candidates(text[low:high], text[low - 1:low] if low else "", text[high:high + 1]):
                scores = self.weights[features].sum(axis=0)
                if scores.max() > 0:  # text outside spans scores 0
                    ending.setdefault(end, []).append((float(scores.max()), start, KINDS[int(scores.argmax())]))
            best: list[tuple[int, float, list[Span]]] = [(0, 0.0, [])]
            for end in sorted(ending):
                total, chosen = best[-1][1:]
                for score, start, kind in ending[end]:
                    before = next(b for b in reversed(best) if b[0] <= start)
                    if before[1] + score > total:
                        total, chosen = before[1] + score, [*before[2], (kind, low + start, low + end)]
                best.append((end, total, chosen))
            found += best[-1][2]
        return found


def _variants(window: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The window as it is, and with its phone number or e-mail address written in a way no rule covers."""
    yield window, spans
    if len(spans) == 1:
        kind, start, end = spans[0]
        plain = re.sub(r"^\+[0-9]+ ?(?=\()", "", window[start:end]) if kind == "phone" else window[start:end]
        plain = plain.replace("@", " (at) ") if kind == "email" else plain
        if plain != window[start:end]:
            yield window[:start] + plain + window[end:], [(kind, start, start + len(plain))]


def fit_span_model(examples: list[tuple[str, list[Span]]], steps: int = 120, ridge: float = 1e-3) -> SpanModel:
    """Maximum likelihood of the right spans of each window, by forward and backward sums over all segmentations."""
    rows, gold = [], []
    for w, (window, spans) in enumerate(examples):
        right = {(s, e): KINDS.index(k) for k, s, e in spans}
        for start, end, features in _candidates(window, "", ""):
            rows.append((w, start, end, *features))
            gold.append(right.get((start, end), -1))
    if not rows:
        return SpanModel(np.full((WIDTH, len(KINDS)), UNSEEN))
    table, gold = np.array(rows), np.array(gold)
    w, start, end, features = table[:, 0], table[:, 1], table[:, 2], table[:, 3:]
    target = (gold[:, None] == np.arange(len(KINDS))).astype(float)
    last = int(end.max())
    by_end, by_start = ([np.flatnonzero(x == t) for t in range(last + 1)] for x in (end, start))
    weights, speed = np.full((WIDTH, len(KINDS)), UNSEEN), np.zeros((WIDTH, len(KINDS)))
    for _ in range(steps):
        chance = np.exp(np.clip(weights[features].sum(axis=1), -30, 30))
        total = chance.sum(axis=1)
        forward, backward = np.ones((last + 1, len(examples))), np.ones((last + 1, len(examples)))
        for t in range(1, last + 1):
            i = by_end[t]
            forward[t] = forward[t - 1] + np.bincount(w[i], forward[start[i], w[i]] * total[i], len(examples))
        for t in range(last - 1, -1, -1):
            i = by_start[t]
            backward[t] = backward[t + 1] + np.bincount(w[i], backward[end[i], w[i]] * total[i], len(examples))
        likely = (forward[start, w] * backward[end, w] / forward[last, w])[:, None] * chance
        pull = np.stack([np.bincount(features.ravel(), np.repeat((target - likely)[:, k], features.shape[1]), WIDTH)
                         for k in range(len(KINDS))], axis=1)
        speed = 0.9 * speed + 2.0 * (pull / np.sqrt(len(examples) * (1 + np.bincount(features.ravel(), minlength=WIDTH)))[:, None]
                                     - ridge * (weights - UNSEEN))
        weights = weights + speed
    return SpanModel(weights)


def learn_spans(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> SpanModel:
    """Fit the field on the windows of about ``sample_docs`` of ``docs`` (doc_id, text), chosen by a hash of doc_id."""
    share = min(1.0, sample_docs / max(docs.count(), 1))
    sample = docs.select("doc_id", "text").where(
        F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = rule_spans(text)
                for low, high in _windows(text):
                    if high - low <= 4 * MOST_REACH:
                        inside = [(k, s - low, e - low) for k, s, e in spans if low <= s and e <= high]
                        rows.append((text[low:high], " ".join(f"{k}:{s}:{e}" for k, s, e in inside)))
            yield pd.DataFrame(rows, columns=["window", "spans"], dtype=str)

    rows = sample.mapInPandas(windows, "window string, spans string").toPandas().sort_values(["window", "spans"])
    examples = []
    for window, spans in rows.itertuples(index=False):
        parsed = [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in spans.split())]
        examples += _variants(window, parsed)
    return fit_span_model(examples)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``rule_spans`` and ``spans`` to ``docs``: personal data in the whole ``text``, as kind, start and end.

    Positions count code points; ends are exclusive.  ``spans`` has all that the rules find and what the
    model adds where they find nothing.  A null text is like an empty one: no spans.  Columns of these
    names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"rules {SPAN}, added {SPAN}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rules, added = [], []
        for text in texts:
            sure = rule_spans(text) if text and re.search("[0-9@]", text) else []
            more = shared.value.spans(text) if text else []
            rules.append([{"kind": k, "start": s, "end": e} for k, s, e in sure])
            added.append([{"kind": k, "start": s, "end": e} for k, s, e in more
                          if all(e <= a or b <= s for _, a, b in sure)])
        return pd.DataFrame({"rules": rules, "added": added})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("rule_spans", "spans")]
    return (docs.select(F.struct(*kept).alias("row"), find("text").alias("found"))
            .select("row.*", F.col("found.rules").alias("rule_spans"), F.concat("found.rules", "found.added").alias("spans")))


def as_text(spans: str) -> Column:
    """A column of spans as ``kind:start:end`` joined by commas, by start and then kind."""
    keyed = F.transform(spans, lambda x: F.struct(
        x["start"], F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("place"), x["end"], x["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Put ``[kind]`` in place of each of ``spans`` in ``text``; overlapping spans become one."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            parts, at = [], 0
            for s in sorted(found, key=lambda s: (s["start"], -s["end"])) if text else ():
                if s["start"] >= at:
                    parts += [text[at:s["start"]], f"[{s['kind']}]"]
                at = max(at, s["end"])
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", F.when(F.size("spans") > 0, replace("text", "spans")).otherwise(F.col("text")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, learn_spans(docs))
    kinds = F.transform("rule_spans", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    return found.select("doc_id", *[c.alias(f"n_{kind}") for c, kind in zip(counts, KINDS)], F.sha2(as_text("rule_spans").cast("binary"), 256).alias("base_sha256"),
                        as_text("spans").alias("spans"))
