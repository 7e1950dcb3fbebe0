"""Personal data in texts: exact rules, and a recurrent tagger that learns from them.

The rules find e-mail addresses, IP addresses, card and phone numbers. A
character-level bidirectional LSTM with CRF transitions adds what the rules
miss, such as phone numbers without a plus sign. It is trained on passages of a
sample of documents, with the rules' spans and with made-up values in other
ways of writing them. All four kinds hold a digit or an ``@``, so it reads
every window of a text that has one. Windows overlap by half; each character
takes its tag from the window whose middle it is nearest, and spans are read
off the whole text's tags, so they may run over several windows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.staging import received, sent
from trendlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A number's digits can't start a match where those before them didn't, so each run of digits is tried once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_OR_AT = re.compile("[0-9@]")
#: What may be personal data that the rules miss: an ``@``, or seven digits with little between them.
DOUBTFUL = re.compile(r"@|[0-9](?:[^A-Za-z0-9]{0,3}[0-9]){6}")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Documents to learn from, passages taken from them, both picked by hash, and characters on each side of a passage's digit.
SAMPLE_DOCUMENTS, SAMPLE_PASSAGES, AROUND = 4000, 3000, 90
HIDDEN, WINDOW, STRIDE = 24, 64, 32
STEPS, BATCH, RATE = 450, 64, 0.025
WINDOWS_AT_ONCE = 1024
CHARACTERS, TAGS = 130, 1 + 2 * len(KINDS)
#: Least mean probability of a span's tags, and least length, for the tagger to add it.
LEAST_CERTAINTY, LEAST_LENGTH = 0.85, 7

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` is tried once, with all it can have before it, so long runs cost no more than their length."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL_CHARACTERS:
            begin -= 1
        found = DOMAIN.match(text, at) if begin < at else None
        at = done = found.end() if found else at + 1
        if found:
            yield begin, found.end()


def _right(kind: int, text: str) -> bool:
    """Whether a match has the numbers that its kind needs."""
    digits = "".join(c for c in text if c in "0123456789")
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in parts)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def rule_spans(text: str) -> list[Span]:
    """Spans ``start, kind, end`` that the rules accept, in order."""
    accepted = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for kind, pattern in ((1, ADDRESS), (2, CARD), (3, PHONE)):
        accepted += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _right(kind, m[0])]
    return sorted(accepted)


def _number(rng: random.Random, n: int) -> str:
    return "".join(rng.choices("0123456789", k=n))


def _written_otherwise(rng: random.Random, kind: int) -> str:
    """A made-up value of a kind, in a way of writing that the rules may miss."""
    if kind == 0:
        name, host = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(2))
        return name + rng.choice(["@", " @ ", "(@)"]) + host + rng.choice([".", "[.]", " . "]) + rng.choice(["com", "org", "net"])
    if kind == 1:
        return rng.choice(["[.]", " . ", "(.)"]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        digits = _number(rng, 15)
        digits += next(d for d in "0123456789" if _luhn(digits + d))
        return rng.choice([".", "/", "_", "  ", " - "]).join(digits[i : i + 4] for i in range(0, 16, 4))
    area, middle, last = _number(rng, 3), _number(rng, 3), _number(rng, 4)
    return rng.choice([
        f"({area}) {middle}-{last}", f"({area}){middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}",
        f"{area} {middle} {last}", f"1-{area}-{middle}-{last}", f"00{area[:2]} {middle} {last}", f"0{area}/{middle}{last}",
    ])


def _other_number(rng: random.Random) -> str:
    """A made-up date, amount, version, code or count."""
    year, small = str(rng.randint(1900, 2040)), [f"{rng.randint(1, 28):02}" for _ in range(3)]
    return rng.choice([
        f"{year}-{small[0]}-{small[1]}", f"{small[0]}/{small[1]}/{year}", f"{small[0]}.{small[1]}.{year}", ":".join(small),
        f"{year}-{int(year) + 1}", f"{rng.randint(1, 999)},{_number(rng, 3)},{_number(rng, 3)}", ".".join(small),
        f"({year})", _number(rng, rng.randint(1, 18)), f"{_number(rng, 3)}-{_number(rng, 1)}-{_number(rng, 6)}-{_number(rng, 2)}-{_number(rng, 1)}",
        f"{rng.randint(1, 99)}.{_number(rng, 2)}", f"{year} {small[0]} {small[1]} {small[2]}",
    ])


def _is_certain(passage: str) -> bool:
    """Whether all that may be personal data in a passage is what the rules find."""
    left, at = [], 0
    for a, _, b in rule_spans(passage):
        left.append(passage[at:a])
        at = max(at, b)
    return not DOUBTFUL.search("x".join([*left, passage[at:]]))


def labelled_windows(passages: list[str], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Windows and their tags, from each passage as it is and with made-up values put between its words.

    Passages that may hold what the rules miss are left out, as they would teach the tagger to miss it too.
    """
    rng, rows, tags = random.Random(seed), [], []
    passages = [p for p in passages if _is_certain(p)] or [""]
    changed = [passages[i % len(passages)] for i in range(2 * SAMPLE_PASSAGES)]
    for i, passage in enumerate(passages + changed):
        text, made = passage, []
        if i >= len(passages):
            ruled = rule_spans(passage)
            gaps = [m.start() for m in re.finditer(" ", passage) if all(m.start() < a or b <= m.start() for a, _, b in ruled)]
            at = rng.choice(gaps or [len(passage)])
            kind = rng.randrange(-2, len(KINDS))
            value = _other_number(rng) if kind < 0 else _written_otherwise(rng, kind)
            text = f"{passage[:at]} {value}{rng.choice(['', '', ',', '.'])}{passage[at:]}"
            made = [(at + 1, kind, at + 1 + len(value))] if kind >= 0 else []
        line = np.zeros(len(text) + 2 * WINDOW, np.int64)
        for a, kind, b in made + rule_spans(text):
            if not line[a:b].any():
                line[a:b], line[a] = 2 * kind + 2, 2 * kind + 1
        starts, own = _windows(text)
        rows.append(own)
        tags.append(line[starts[:, None] + np.arange(WINDOW)])
    return np.concatenate(rows), np.concatenate(tags)


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that hold a digit or ``@``, and the characters in them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    wanted = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64)) // STRIDE
    starts = np.unique(np.concatenate([wanted, np.maximum(wanted - 1, 0)])) * STRIDE
    padded = np.full(len(codes) + 2 * WINDOW, CHARACTERS - 1, np.uint8)
    padded[: len(codes)] = np.minimum(codes, 128)
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(p: dict, side: str, rows: np.ndarray, trace: list | None = None) -> np.ndarray:
    n, h = len(rows), HIDDEN
    state, cell, states = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), np.empty((WINDOW, n, h), np.float32)
    for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
        x = p["in_" + side][rows[:, t]] + state @ p["own_" + side]
        gates, new = _sigmoid(x[:, : 3 * h]), np.tanh(x[:, 3 * h :])
        after = gates[:, :h] * cell + gates[:, h : 2 * h] * new
        if trace is not None:
            trace.append((t, state, cell, gates, new, np.tanh(after)))
        cell, state = after, gates[:, 2 * h :] * np.tanh(after)
        states[t] = state
    return states


def _unread(p: dict, grads: dict, side: str, rows: np.ndarray, trace: list, by_state: np.ndarray) -> None:
    h = HIDDEN
    carried, by_cell = np.zeros_like(by_state[0]), np.zeros_like(by_state[0])
    changes, places = [], []
    for t, state, cell, gates, new, shown in reversed(trace):
        total = carried + by_state[t]
        by_cell = by_cell + total * gates[:, 2 * h :] * (1 - shown**2)
        d_gates = np.concatenate([by_cell * cell, by_cell * new, total * shown], axis=1) * gates * (1 - gates)
        d = np.concatenate([d_gates, by_cell * gates[:, h : 2 * h] * (1 - new**2)], axis=1)
        grads["own_" + side] += state.T @ d
        changes.append(d)
        places.append(rows[:, t])
        carried, by_cell = d @ p["own_" + side].T, by_cell * gates[:, :h]
    is_character = (np.arange(CHARACTERS)[:, None] == np.concatenate(places)).astype(np.float32)
    grads["in_" + side] += is_character @ np.concatenate(changes)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _beliefs(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The CRF's probability of each tag at each place, and of each move summed over all places."""
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, len(scores)):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in reversed(range(len(scores) - 1)):
        behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    whole = _log_sum(ahead[-1], 1)
    pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - whole[None, :, None, None]
    return np.exp(ahead + behind - whole[None, :, None]), np.exp(pairs).sum(axis=(0, 1))


def train(rows: np.ndarray, tags: np.ndarray, seed: int = 11) -> dict[str, np.ndarray]:
    """Fit the tagger to windows and their tags by Adam on the CRF's likelihood."""
    rng = np.random.default_rng(seed)
    p = {f"in_{s}": rng.normal(0, 0.2, (CHARACTERS, 4 * HIDDEN)) for s in "fb"}
    p |= {f"own_{s}": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)) for s in "fb"}
    p |= {"out": rng.normal(0, 0.2, (2 * HIDDEN, TAGS)), "bias": np.zeros(TAGS), "moves": np.zeros((TAGS, TAGS))}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        some = rng.integers(0, len(rows), BATCH)
        own, true, traces = rows[some], tags[some].T, {"f": [], "b": []}
        states = np.concatenate([_read(p, s, own, traces[s]) for s in "fb"], axis=2)
        error, moved = _beliefs(states @ p["out"] + p["bias"], p["moves"])
        np.put_along_axis(error, true[:, :, None], np.take_along_axis(error, true[:, :, None], 2) - 1, 2)
        np.subtract.at(moved, (true[:-1].ravel(), true[1:].ravel()), 1)
        error, grads = error / BATCH, {k: np.zeros_like(v) for k, v in p.items()}
        grads["out"], grads["bias"] = np.einsum("tnh,tnk->hk", states, error), error.sum(axis=(0, 1))
        grads["moves"] = moved / BATCH
        by_state = error @ p["out"].T
        _unread(p, grads, "f", own, traces["f"], by_state[..., :HIDDEN])
        _unread(p, grads, "b", own, traces["b"], by_state[..., HIDDEN:])
        size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g / max(1.0, size / 5)
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            p[k] -= RATE * (1 - step / (STEPS + 1)) * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in p.items()}


def _decoded(p: dict, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most likely tags of each window (Viterbi), and their probabilities."""
    scores = np.concatenate([_read(p, s, rows) for s in "fb"], axis=2) @ p["out"] + p["bias"]
    best, back = scores[0], []
    for t in range(1, WINDOW):
        through = best[:, :, None] + p["moves"]
        back.append(through.argmax(axis=1))
        best = through.max(axis=1) + scores[t]
    path = [best.argmax(axis=1)]
    for step in reversed(back):
        path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
    tags = np.stack(path[::-1])
    return tags.T, np.take_along_axis(_beliefs(scores, p["moves"])[0], tags[:, :, None], 2)[:, :, 0].T


def _added_spans(text: str, ruled: list[Span], starts: np.ndarray, tags: np.ndarray, certainty: np.ndarray) -> Iterator[Span]:
    """Spans in a text's tags, put together from its windows, that touch none of the rules' spans."""
    line, sure = np.zeros(len(text) + 2 * WINDOW, np.uint8), np.zeros(len(text) + 2 * WINDOW, np.float32)
    for part in (slice(0, WINDOW), slice(STRIDE // 2, STRIDE // 2 + STRIDE)):  # where windows overlap, their middles count
        places = starts[:, None] + np.arange(WINDOW)[part]
        line[places], sure[places] = tags[:, part], certainty[:, part]
    taken = np.zeros(len(line) + 1, np.int64)
    for a, _, b in ruled:
        taken[a + 1 : b + 1] = 1
    taken = np.cumsum(taken)
    changes = np.flatnonzero(line[1:] != line[:-1]) + 1
    for begin in np.flatnonzero(line % 2 == 1).tolist():
        end = begin + 1
        if line[end] == line[begin] + 1:
            end = int(changes[np.searchsorted(changes, end, "right")])
        kind = (int(line[begin]) - 1) // 2
        if (
            end <= len(text) and end - begin >= LEAST_LENGTH and taken[end] == taken[begin]
            and sure[begin:end].mean() >= LEAST_CERTAINTY and (_right(kind, text[begin:end]) if kind else "@" in text[begin:end])
        ):
            yield begin, kind, end


def _finder(shared: Any):
    def find(texts: pa.Array) -> pa.Array:
        p, found, waiting, n_waiting = received(shared), [], [], 0
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

        def tag() -> None:
            every = np.concatenate([own for *_, own in waiting])
            parts = [_decoded(p, every[at : at + WINDOWS_AT_ONCE]) for at in range(0, len(every), WINDOWS_AT_ONCE)]
            tags, sure = np.concatenate([t.astype(np.uint8) for t, _ in parts]), np.concatenate([s for _, s in parts])
            at = 0
            for i, text, starts, _ in waiting:
                own = slice(at, at := at + len(starts))
                found[i] += [(*s, False) for s in _added_spans(text, [s[:3] for s in found[i]], starts, tags[own], sure[own])]
            waiting.clear()

        for i, text in enumerate(texts):
            text = text.as_py() or ""
            some = DIGIT_OR_AT.search(text)
            found.append([(*s, True) for s in rule_spans(text)] if some else [])
            if p and some:
                waiting.append((i, text, *_windows(text)))
                n_waiting += len(waiting[-1][2])
                if n_waiting >= WINDOWS_AT_ONCE:
                    tag()
                    n_waiting = 0
        if waiting:
            tag()
        return pa.array(
            [[{"kind": KINDS[k], "start": a, "end": b, "by_rule": rule} for a, k, b, rule in sorted(own)] for own in found], kind
        )

    return find


def finder(docs: DataFrame) -> Column:
    """Learn from ``doc_id, text`` and return a function of a column ``text``: its spans in order.

    The tagger is fitted to ``SAMPLE_PASSAGES`` passages of ``SAMPLE_DOCUMENTS``
    documents at most; without any it adds nothing. Places count code points,
    ends are exclusive, and a null text is empty. Repeated rows and null ids
    are searched like any other row.
    """
    ids = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = docs.join(F.broadcast(ids.distinct()), "doc_id", "left_semi")
    around = F.lit(f"(?s).{{0,{AROUND}}}[0-9@].{{0,{AROUND}}}")
    passages = sample.select(F.explode(F.regexp_extract_all("text", around, F.lit(0))).alias("passage")).distinct()
    chosen = passages.orderBy(F.xxhash64("passage"), "passage").limit(SAMPLE_PASSAGES).collect()
    model = train(*labelled_windows([r.passage for r in chosen])) if chosen else None
    kind = "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
    return F.arrow_udf(_finder(sent(docs.sparkSession, model)), kind)(F.col("text"))


def personal_data_at(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: the rules' counts and a digest of their spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", finder(docs).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long")

    ruled = F.filter("found", lambda s: s["by_rule"])
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(ruled), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
