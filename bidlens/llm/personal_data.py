"""Personal data in texts: well-formed values by rule, further ones by a semi-Markov random field.

E-mail and IP addresses, payment cards and international phone numbers follow
fixed rules. Other personal values have no single form: access credentials,
phone numbers without a country code, e-mail addresses spelled out. For these,
a semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004) scores
whole candidate spans, of at most ``MAX_TOKENS`` tokens, by their shape, size
and neighbours, and dynamic programming picks the best set of spans and kinds
for each stretch of text that holds a digit, a spelled-out sign or the name of
a credential before its value.

The field is fitted on made-up values placed into a bounded sample of the
texts; so are look-alikes such as dates, prices and version numbers.

Defined results: a null or empty text has no spans. Positions count code
points, ends are exclusive. Spans of the random field that overlap one found
by rule give way to it.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Callable
from math import exp, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import sampled_values, with_computed
from bidlens.sources.tables import read_table

RULE_KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = ("credential", "local_phone", "spelled_email")
MAX_TOKENS = 8
TRAINING_TEXTS = 600

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> list[Span]:
    # Every address has one "@", so the search goes from sign to sign and looks back only to the one before.
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            out.append(("email", start, domain.end()))
        end = out[-1][2] if out and out[-1][2] > at else at + 1
        at = text.find("@", end)
    return out


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, payment cards and international phone numbers, by start."""
    out = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out, key=lambda s: (s[1], RULE_KINDS.index(s[0])))


_TOKEN = re.compile(r"[^\W_]+(?:[_/][^\W_]+)*|[^\w\s]|_")
# What a stretch worth reading must hold.
_SIGN = re.compile(r"[0-9]|[(\[]at[)\]]|\bdot\b")
# Names that a credential's value follows, after ":" or "=" and perhaps a quote.
_NAMES = ("password", "passwd", "pwd", "passphrase", "token", "secret", "key")
_NAMED = re.compile(rf"(?i:{'|'.join(_NAMES)})[\"']?\s?[:=]")
# Access key ids of a cloud provider, which may lack digits.
_KEY_ID = re.compile(r"AKIA[A-Z2-7]{16}")
_OPENS = re.compile(f"{_SIGN.pattern}|{_NAMED.pattern}|{_KEY_ID.pattern}")
_REACH = 60


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text that may hold a value for the random field, cut at white space."""
    out: list[tuple[int, int]] = []
    at, lowered = 0, text.lower()
    # Few texts name a credential; the others need only the quicker pattern.
    opens = _OPENS if "akia" in lowered or any(name in lowered for name in _NAMES) else _SIGN
    while sign := opens.search(text, at):
        before = out[-1][1] if out else 0
        start, end = max(sign.start() - _REACH, before), sign.end()
        while start > before and start < sign.start() and not text[start - 1].isspace():
            start += 1
        # Within a long token there is no white space to cut at, so all of it belongs here.
        while start > before and not text[start - 1].isspace():
            start -= 1
        while near := opens.search(text, end, end + _REACH):
            end = near.end()
        stop = min(len(text), end + _REACH)
        while stop < len(text) and stop > end and not text[stop].isspace():
            stop -= 1
        while stop < len(text) and not text[stop].isspace():
            stop += 1
        out.append((start, stop))
        at = stop
    return out


def _shape(token: str) -> str:
    if len(token) >= 12 and token.isascii():
        digits = sum(c.isdigit() for c in token)
        return "long:" + ("digits" if digits == len(token) else "letters" if not digits else "mixed")
    if token.isdigit():
        return f"9{len(token)}"
    return token.lower() if len(token) < 4 else "a9" if any(c.isdigit() for c in token) else "a"


def named_values(tokens: list[str]) -> dict[int, str]:
    """Where the values of named credentials start, with the names."""
    out = {}
    for k, token in enumerate(tokens[:-1]):
        if k and token in (":", "="):
            named = tokens[k - 2 if k > 1 and tokens[k - 1] in "\"'" else k - 1].lower()
            if name := next((n for n in _NAMES if named.endswith(n)), None):
                out[k + 2 if tokens[k + 1] in "\"'" else k + 1] = name
    return out


def span_features(tokens: list[str], shapes: list[str], start: int, end: int, name: str = "") -> list[str]:
    """What is known of a candidate span as a whole. ``name`` is that of the credential whose value starts here."""
    before = tokens[start - 1].lower() if start else "^"
    earlier = tokens[start - 2].lower() if start > 1 else "^"
    after = shapes[end] if end < len(tokens) else "$"
    shape = " ".join(shapes[start:end])
    digits = sum(c.isdigit() for t in tokens[start:end] for c in t)
    marks = " ".join(s for s in shapes[start:end] if s != "a")
    return [
        "bias", f"name={name}", f"name+shape={name} {shape}", f"shape={shape}", f"marks={marks}", f"digits={min(digits, 16)}", f"tokens={end - start}", f"before={before}",
        f"before2={earlier} {before}", f"after={after}", f"first={shapes[start]}", f"last={shapes[end - 1]}", f"shape+before={before} {shape}",
    ]


class SpanField:
    """The random field: weights by kind and feature."""

    def __init__(self, weights: dict[tuple[str, str], float]):
        self.weights = weights

    def segments(self, tokens: list[str]) -> dict[tuple[int, int], list[str]]:
        """Features of every candidate span: one that holds a digit or a spelled-out sign, or follows a credential's name."""
        shapes, names = [_shape(t) for t in tokens], named_values(tokens)
        signs = [bool(_SIGN.search(t) or _KEY_ID.fullmatch(t)) or t == "dot" for t in tokens]
        return {
            (i, j): span_features(tokens, shapes, i, j, names.get(i, ""))
            for i in range(len(tokens)) for j in range(i + 1, min(len(tokens), i + MAX_TOKENS) + 1) if i in names or any(signs[i:j])
        }

    def score(self, kind: str, features: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def best(self, tokens: list[str]) -> list[Span]:
        """The best-scoring set of disjoint spans, as kinds and token positions."""
        total: list[float] = [0.0] + [float("-inf")] * len(tokens)
        back: list[Span | None] = [None] * (len(tokens) + 1)
        by_end: dict[int, list[tuple[int, list[str]]]] = defaultdict(list)
        for (i, j), features in self.segments(tokens).items():
            by_end[j].append((i, features))
        for j in range(1, len(tokens) + 1):
            total[j] = total[j - 1]
            for i, features in by_end[j]:
                for kind in FIELD_KINDS:
                    if (value := total[i] + self.score(kind, features)) > total[j]:
                        total[j], back[j] = value, (kind, i, j)
        out, j = [], len(tokens)
        while j:
            if back[j]:
                out.append(back[j])
                j = back[j][1]
            else:
                j -= 1
        return out[::-1]

    def learn(self, tokens: list[str], gold: list[Span], sums: dict[tuple[str, str], float], rate: float = 0.3) -> None:
        """One step up the conditional likelihood of the gold spans, by forward and backward sums over segmentations."""
        candidates = self.segments(tokens)
        scores = {(kind, i, j): self.score(kind, f) for (i, j), f in candidates.items() for kind in FIELD_KINDS}
        n = len(tokens)
        forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
        ending, starting = defaultdict(list), defaultdict(list)
        for (_, i, j), s in scores.items():
            ending[j].append((i, s))
            starting[i].append((j, s))
        add = lambda values: max(values) + log(sum(exp(v - max(values)) for v in values))
        for j in range(1, n + 1):
            forward[j] = add([forward[j - 1], *(forward[i] + s for i, s in ending[j])])
        for i in range(n - 1, -1, -1):
            backward[i] = add([backward[i + 1], *(backward[j] + s for j, s in starting[i])])
        wanted = set(gold)
        for (kind, i, j), s in scores.items():
            slope = ((kind, i, j) in wanted) - exp(forward[i] + s + backward[j] - forward[n])
            if abs(slope) > 1e-4:
                for f in candidates[i, j]:
                    key = (kind, f)
                    sums[key] = sums.get(key, 0.0) + slope * slope
                    self.weights[key] = self.weights.get(key, 0.0) + rate * slope / (1e-3 + sums[key] ** 0.5)


def _made_up(rng: random.Random) -> tuple[str, str | None, str]:
    """An invented phrase: what comes before the value, its kind (None for a look-alike), and the value."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
    secret = "".join(rng.choices("0123456789abcdef" if rng.random() < 0.6 else "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=rng.randint(16, 40)))
    key = rng.choice(["password", "passwd", "token", "secret", "api_key", "key"])
    phrase = "".join(word() for _ in range(rng.randint(2, 5)))
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=rng.randint(16, 40)))
    return rng.choice([
        (f"{key}: ", "credential", rng.choice([phrase + "xyz", letters])), (f'{key} = "', "credential", letters), ("password: ", "credential", phrase),
        ("password=", "credential", word() + "-" + word()), ("the key: ", None, word()), ("a token: ", None, word()), ("no secret: ", None, word()),
        (f'{key} = "', "credential", secret), (f"{key}=", "credential", secret), (f"{key}: ", "credential", secret),
        ("", "credential", "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))),
        ("", "local_phone", f"({digits(3)}) {digits(3)}-{digits(4)}"), ("call ", "local_phone", f"{digits(3)}-{digits(3)}-{digits(4)}"),
        ("tel ", "local_phone", f"{digits(3)} {digits(3)} {digits(4)}"),
        ("", "spelled_email", f"{word()} (at) {word()} dot com"), ("", "spelled_email", f"{word()} [at] {word()} dot org"),
        ("", None, f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}"), ("", None, f"{digits(2)}:{digits(2)}"), ("version ", None, f"{digits(1)}.{digits(1)}"),
        ("", None, f"{digits(2)},{digits(3)}"), ("in ", None, f"19{digits(2)}"), ("$", None, f"{digits(3)}.{digits(2)}"), ("", None, f"{digits(3)}-{digits(3)}"),
        ("", None, digits(rng.randint(5, 18))), ("the dot ", None, word()), ("item ", None, f"{word()}{digits(3)}"), ("sha ", None, secret[:7] + "0"),
        ("", None, f"+1 ({digits(3)}) 555-{digits(4)}"), ("", None, f"{digits(2)}.{digits(2)}.{digits(3)}.{digits(2)}"), ("", None, f"{word()}.{digits(2)}@{word()}.example.com"),
    ])


def train_span_field(texts: list[str], seed: int = 7, epochs: int = 3) -> SpanField:
    """Fits the field on made-up values and look-alikes, each set into one of the given texts."""
    rng, field, sums, examples = random.Random(seed), SpanField({}), {}, []
    for text in texts * max(1, TRAINING_TEXTS // max(1, len(texts))):
        words = text.split(" ")
        at = rng.randint(0, len(words))
        lead, kind, value = _made_up(rng)
        left = " ".join([*words[max(0, at - 6) : at], lead])
        around = left + value + ('"' if lead.endswith('"') else "") + " " + " ".join(words[at : at + 6])
        found = list(_TOKEN.finditer(around))
        inside = [k for k, t in enumerate(found) if len(left) <= t.start() and t.end() <= len(left) + len(value)]
        examples.append(([t[0] for t in found], [(kind, inside[0], inside[-1] + 1)] if kind and inside else []))
    for _ in range(epochs):
        rng.shuffle(examples)
        for tokens, gold in examples:
            field.learn(tokens, gold, sums)
    field.weights = {k: v for k, v in field.weights.items() if abs(v) > 1e-3}
    return field


def field_spans(text: str, field: SpanField, taken: list[Span]) -> list[Span]:
    """Spans that the random field adds to those already taken."""
    out = []
    for start, end in stretches(text):
        found = list(_TOKEN.finditer(text, start, end))
        for kind, i, j in field.best([t[0] for t in found]):
            span = (kind, found[i].start(), found[j - 1].end())
            if not any(span[1] < e and s < span[2] for _, s, e in taken):
                out.append(span)
    return out


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", texts: int = TRAINING_TEXTS) -> SpanField:
    """Fits the field against the background of at most ``texts`` texts, chosen by a hash of their id."""
    return train_span_field(sampled_values(docs, id_column, text_column, texts) or ["the text"])


def _as_rows(spans: list[Span]) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in spans]


def find_personal_data(docs: DataFrame, field: SpanField, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The documents with ``by_rule`` and ``by_field``: arrays of (kind, start, end) in each whole text."""

    def compute(texts: list[bytes]) -> list[list]:
        by_rule, by_field = [], []
        for text in map(bytes.decode, texts):
            spans = rule_spans(text)
            by_rule.append(_as_rows(spans))
            by_field.append(_as_rows(field_spans(text, field, spans)))
        return [by_rule, by_field]

    kind = "array<struct<kind:string,start:int,end:int>>"
    return with_computed(docs, text_column, compute, f"by_rule {kind}, by_field {kind}", keep)


def _listed(spans):
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str):
    return F.size(F.filter("by_rule", lambda s: s["kind"] == kind))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.

    One row per document: doc_id, counts of the kinds found by rule,
    base_sha256 (of those spans as kind:start:end), spans (all of them),
    n_spans (how many those are).
    """
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit(docs), keep=["doc_id"])
    order: Callable = lambda s: F.struct(s["start"].alias("at"), F.array_position(F.array(*map(F.lit, RULE_KINDS + FIELD_KINDS)), s["kind"]).alias("k"), s.alias("span"))
    merged = F.transform(F.array_sort(F.transform(F.concat("by_rule", "by_field"), order)), lambda s: s["span"])
    counts = [_count_of(kind).cast("long").alias(f"n_{kind}") for kind in RULE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("by_rule")), 256).alias("base_sha256"), _listed(merged).alias("spans"), (F.size("by_rule") + F.size("by_field")).cast("long").alias("n_spans"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with every personal value replaced by its kind in brackets; ``n_chars`` follows the text."""
    field = fit(docs)

    def compute(texts: list[bytes]) -> list[list]:
        out = []
        for text in map(bytes.decode, texts):
            spans = rule_spans(text)
            pieces, at = [], 0
            for kind, start, end in sorted(spans + field_spans(text, field, spans), key=lambda s: (s[1], -s[2])):
                if start >= at:
                    pieces += [text[at:start], f"[{kind}]"]
                at = max(at, end)
            out.append("".join([*pieces, text[at:]]))
        return [out]

    clean = with_computed(docs.withColumn("_own", F.struct(*docs.columns)), "text", compute, "_clean string", keep=["_own"])
    new = {"text": F.when(F.col("_own.text").isNotNull(), F.col("_clean"))}
    new["n_chars"] = F.length(new["text"]).cast(dict(docs.dtypes).get("n_chars", "long"))
    return clean.select(*[new[c].alias(c) if c in new else F.col(f"_own.`{c}`") for c in docs.columns])
