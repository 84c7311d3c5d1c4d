"""Secrets in documents: three written rules and a network for what they miss."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.llm.convnet import ByteConvNet
from sievekit.llm.rows import append_columns, in_slices, stored

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Candidates of the network: unbroken runs that are long enough for a credential.
LEAST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
# Steps of a path or values of a query that are long enough on their own.
SEGMENT = re.compile(rf"[A-Za-z0-9+_-]{{{LEAST},}}")
# Characters before, within and after a candidate that the network sees at once.
# Longer candidates are seen in parts that start every STEP characters.
BEFORE, WITHIN, AFTER, STEP = 24, 48, 8, 24
# Alphabets of the keys that are made up for training, so that more is learned than the rules know.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower case": "abcdefghijklmnopqrstuvwxyz0123456789",
    "letters and digits": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
SECRET = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def by_rules(text: str, runs: list[re.Match]) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of what the rules find; ``runs`` are the candidates.

    An access key or a long hexadecimal number lies within one candidate.
    """
    found, lower = [], text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for run in runs:
        for kind, rule, least in (("access", ACCESS, 16), ("hex", HEX, 32)):
            for m in rule.finditer(text, run.start(), run.end()):
                if len(m[0]) >= least:
                    found.append((m.start(), kind, m.end()))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def windows(text: str, start: int, end: int) -> list[tuple[int, int, bytes]]:
    """Overlapping parts that cover a candidate: start, end, and what the network sees.

    That is the part and, in a fixed layout, what surrounds the candidate there;
    other scripts' letters are one symbol. Of a candidate that takes several
    parts, long segments are seen on their own as well.
    """
    spans = [(start, end)]
    if end - start > WITHIN:
        spans += [m.span() for m in SEGMENT.finditer(text, start, end) if m.span() != (start, end)]
    made = []
    for first, last in spans:
        for low in range(first, max(first + 1, last - WITHIN + STEP), STEP):
            high = min(last, low + WITHIN)
            before = text[max(0, low - BEFORE) : low] if low == start else ""
            after = text[high : high + AFTER] if high == end else ""
            seen = before.rjust(BEFORE) + text[low:high].ljust(WITHIN) + after.ljust(AFTER)
            made.append((low, high, seen.encode("latin-1", "replace")))
    return made


@dataclass
class SecretModel:
    """A network, the scale and shift that calibrate it, and the threshold in use."""

    network: ByteConvNet | None = None
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def probabilities(self, windows: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), 1, -1)
        raw = np.clip(self.network.predict(data).astype(float), 1e-9, 1 - 1e-9)
        return 1 / (1 + np.exp(-(self.scale * np.log(raw / (1 - raw)) + self.shift)))

    def find(self, text: str | None) -> list[dict]:
        """All secrets of ``text`` by start: the rules' and, where no rule matched, learned ones."""
        if not text:
            return []
        runs = list(CANDIDATE.finditer(text))
        found = [(*x, 1.0) for x in by_rules(text, runs)]
        free = [m.span() for m in runs if not any(s < m.end() and m.start() < e for s, _, e, _ in found)]
        if self.network and free:
            parts = [windows(text, *span) for span in free]
            seen = self.probabilities([window for of_one in parts for _, _, window in of_one])
            scores = np.maximum.reduceat(seen, np.cumsum([0, *map(len, parts[:-1])]))
            found += [(s, "learned", e, float(p)) for (s, e), p in zip(free, scores, strict=True) if p >= self.threshold]
        found.sort(key=lambda x: (x[0], KINDS.index(x[1])))
        return [{"kind": kind, "start": s, "end": e, "score": p} for s, kind, e, p in found]


def made_up(rng: random.Random, alphabets: list[str]) -> tuple[bytes, bytes]:
    """What the network sees of a random key, and of an ordinary long run such as a path or a name."""

    def word() -> str:
        # Letters about as frequent as in prose, in no particular order: case and digits tell a key, not the language.
        return "".join(rng.choices("eeeeaaaooiiinnnttssrrllddhhuccmmfpgwybvkxjqz", k=rng.randint(2, 9)))

    key = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, WITHIN)))
    joint, style = rng.choice(["-", "_", "/", "=", "", ""]), rng.choice([str.lower, str.lower, str.title, str.upper])
    parts = [str(rng.randint(1, 2030)) if joint and rng.random() < 0.15 else style(word()) for _ in range(24)]
    plain = joint.join(parts)[: rng.randint(LEAST, WITHIN)]
    if rng.random() < 0.2:
        # Rulers, and numbers of accounts or cards.
        plain = rng.choice([rng.choice("=-_x0") * len(plain), "".join(rng.choices("0123456789", k=len(plain)))])
    around = [f"{word()} {word()} {word()}{rng.choice([' ', ': ', '='])}" for _ in range(2)]
    return tuple(windows(f"{before}{run} {word()}", len(before), len(before) + len(run))[0][2] for before, run in zip(around, (key, plain), strict=True))


def findings(docs: DataFrame, text: str = "text", most_rows: int = 20_000) -> DataFrame:
    """Labelled candidates ``(window, secret)`` from all documents, up to half of ``most_rows`` of each label.

    What a rule matches counts as a secret, every other candidate does not.
    Rare secrets are all found; of many, those with the smallest hashes are
    taken, so each task passes on a bounded number. Reviewed findings of the
    same two columns can be used in place of these or added to them.
    """
    most = most_rows // 2

    def label(batches):
        drawn = ({}, {})
        for batch in in_slices(batches):
            for value in batch["text"].to_pylist():
                runs = list(CANDIDATE.finditer(value))
                hits = by_rules(value, runs)
                for m in runs:
                    parts = windows(value, *m.span())
                    for start, end, seen in parts:
                        held = max((min(end, e) - max(start, s) for s, _, e in hits), default=0)
                        # A part with only a few characters of a secret is neither.
                        if len(parts) == 1 or not 0 < held < LEAST:
                            drawn[held > 0][xxhash.xxh3_64_intdigest(seen) >> 1] = seen
            for found in drawn:
                if len(found) > 2 * most:
                    for place in sorted(found)[most:]:
                        del found[place]
        for secret, found in enumerate(drawn):
            places = sorted(found)[:most]
            columns = [pa.array([found[x] for x in places], pa.binary()), pa.array([secret] * len(places), pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(places, pa.int64())], names=["window", "secret", "place"])

    rows = docs.select(F.col(text).alias("text")).dropna()
    made = stored(rows.mapInArrow(label, "window binary, secret int, place long"), "findings").distinct()
    secret, other = (made.where(F.col("secret") == x).orderBy("place").limit(most) for x in (1, 0))
    return secret.unionByName(other).select("window", "secret")


def train(
    labelled: DataFrame, recall: float = 0.99, sure: float = 0.9, alphabets: Iterable[str] = ALPHABETS, examples: int = 3000
) -> SecretModel:
    """Learn from ``labelled(window, secret)``, a bounded table, and from made-up ``examples`` of both labels.

    The made-up keys use the named ``alphabets``; with them, keys that no rule
    matches are learned, and a corpus with few findings or none has a network too.
    A fifth of each label is held out. On it, the scores are calibrated (logistic fit). The
    threshold is the probability ``sure``, or lower if that takes it to find the
    share ``recall`` of the secrets. Half of the secrets are shown without the text around them,
    so that a key without a telling name is found too.
    """
    table = labelled.toArrow().sort_by("window")
    rng, drawn = random.Random(5), [ALPHABETS[name] for name in alphabets]
    made = [made_up(rng, drawn) for _ in range(examples)]
    seen = [*table["window"].to_pylist(), *(key for key, _ in made), *(plain for _, plain in made)]
    labels = np.concatenate([table["secret"].to_numpy(), np.ones(examples), np.zeros(examples)]).astype(np.float32)
    data = np.frombuffer(b"".join(seen), np.uint8).reshape(len(labels), 1, -1).copy()
    bare = (labels == 1) & (np.arange(len(labels)) % 2 == 0)
    data[bare, :, :BEFORE] = data[bare, :, -AFTER:] = ord(" ")
    held = np.zeros(len(labels), bool)
    for label in (0, 1):
        held[np.flatnonzero(labels == label)[::5]] = True
    model = SecretModel(ByteConvNet.new(4, 12))
    model.network.fit(data[~held], labels[~held], epochs=max(2, min(20, 40_000 // len(labels))))
    raw = np.clip(model.network.predict(data[held]).astype(float), 1e-9, 1 - 1e-9)
    logit, truth = np.log(raw / (1 - raw)), labels[held]
    for _ in range(500):
        error = 1 / (1 + np.exp(-(model.scale * logit + model.shift))) - truth
        model.scale = max(0.05, model.scale - 0.05 * float((error * logit).mean()))
        model.shift -= 0.05 * float(error.mean())
    scores = 1 / (1 + np.exp(-(model.scale * logit + model.shift)))
    secret = np.sort(scores[truth == 1])
    model.threshold = min(sure, float(secret[int(len(secret) * (1 - recall))]))
    return model


def with_secrets(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end (code points, end exclusive) and score.

    Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(T.ArrayType(SECRET))
        return lambda texts: [pa.array([shared.value.find(t) for t in texts.to_pylist()], kind)]

    return append_columns(docs, text, [T.StructField("secrets", T.ArrayType(SECRET))], compute)


def redacted(docs: DataFrame, model: SecretModel, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; nulls stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(value: str | None) -> str | None:
        parts, done = [], 0
        for secret in shared.value.find(value):
            if secret["end"] > done:
                parts += [value[done : max(done, secret["start"])], mark if secret["start"] >= done else ""]
                done = secret["end"]
        return "".join([*parts, value[done:]]) if parts else value

    def compute():
        return lambda texts: [pa.array([clean(t) for t in texts.to_pylist()], pa.string())]

    return append_columns(docs, text, [T.StructField(text, T.StringType())], compute).select(docs.columns)
