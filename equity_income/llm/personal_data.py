"""Personal data in text: patterns for the plain forms, and a trained tagger for the others."""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame

from equity_income.llm.batches import add_columns

#: Kinds of spans, in the order in which spans that begin together are listed.  Patterns find the first four.
KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match that fails at the first digit of a run fails at the others too.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append(("email", start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def plain_spans(text: str) -> list[Span]:
    """Spans of addresses, card and phone numbers in their plain forms, by kind and then by place."""
    found = _emails(text) if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by start and then by kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


# The tagger.  It reads all words between white space.
_WORD = re.compile(r"\S+")
_AT, _DOT = re.compile(r"\bat\b", re.IGNORECASE), re.compile(r"\bdot\b|\w\.\w", re.IGNORECASE)
_PLAIN_WORD = re.compile("([A-ZÀ-ÖØ-Þ]?)([a-zà-öø-ÿ]+)([.,]?)")
#: Words that one process remembers, words among them whose scores differ, and words that it tags at once.
REMEMBERED, DIFFERENT, TOGETHER = 200_000, 100_000, 200_000
_RUNS = [(re.compile(p), s) for p, s in ((r"[a-zà-öø-ÿ]+", "a"), (r"[A-ZÀ-ÖØ-Þ]+", "A"), (r"[0-9]+", "9"))]
TAGS = ("", *KINDS)


def _alone(w: str) -> tuple[str, list[str]]:
    """The shape of a word, and names of what holds for it alone: its shape, length, letters and digits."""
    start, shape = w[:200], w[:200]
    for run, sign in _RUNS:
        shape = run.sub(sign, shape)
    # Codes change between letters and digits at random places; their shapes count as one.
    shape = "code" if re.search("(?:[aA]9){2}|(?:9[aA]){2}", shape) or len(start) >= 16 and "9" in shape and start.isalnum() else re.sub(r"(.{1,2}?)\1{2,}", r"\1\1*", shape)[:12]
    digits, letters = sum(c.isdigit() for c in start), sum(c.isalpha() for c in start)
    core = w.partition("=")[2 * ("=" in w[1:-1])].strip("\"'.,;:!?()[]")
    kind = ("hex" if re.fullmatch(r"[0-9a-f]+", core) else "code" if re.fullmatch(r"[0-9A-Z]+", core) else "mixed" if core.isalnum() else "other") if digits and letters else "digits" if digits else "word"
    own = [f"shape {shape}", f"kind {kind} {min(len(core) // 5, 3)}", f"digits {min(digits, 12) if not letters else min(digits, 2)} {letters > 0}", f"kind {kind}", "bias"]
    if "=" in w[1:-1]:
        own.append(f"named {w.split('=')[0].lower()[:12]}")
    return shape, own


#: Places of the neighbours that count for a word.
_STEPS = (-2, -1, 1)


def _beside(w: str) -> str:
    """What counts of a word for its neighbours, besides its shape."""
    return w.lower().strip(".,:")[:12]


def _features(words: list[str]) -> list[list[str]]:
    """Names of what holds for each word, and of the words and shapes around it."""
    alone, made = [_alone(w) for w in words], []
    for i, (_, own) in enumerate(alone):
        here = list(own)
        for step in _STEPS:
            near = i + step
            here += [f"{step} {_beside(words[near])}", f"{step} {alone[near][0]}"] if 0 <= near < len(words) else [f"{step} none"]
        made.append(here)
    return made


class SpanTagger:
    """Linear-chain conditional random field over words, trained on marked-up lines."""

    def __init__(self, lines: list[str], rounds: int = 300, rate: float = 0.1, decay: float = 2e-3):
        known = [self._marked_up(line) for line in lines]
        self.names: dict[str, int] = {}
        self.places: dict[str, int] = {}
        self.alike: dict[tuple | str, int] = {}
        self.scores = np.zeros((0, 1 + len(_STEPS), len(TAGS)))
        rows = [_features(words) for words, _ in known]
        for name in (n for row in rows for here in row for n in here):
            self.names.setdefault(name, len(self.names))
        tags, size = len(TAGS), max((len(r) for r in rows), default=0)
        self.weights, self.moves = np.zeros((len(self.names) + 1, tags)), np.zeros((tags, tags))
        if not size:
            return
        x, lengths = self._numbers(rows, size)
        y = np.zeros((len(rows), size), np.int64)
        for i, (_, own) in enumerate(known):
            y[i, : len(own)] = own
        real = np.arange(size) < lengths[:, None]
        true = np.eye(tags)[y] * real[..., None]
        steady = [[np.zeros_like(p) for p in (self.weights, self.moves)] for _ in range(2)]
        both = real[:, 1:]
        true_moves = np.einsum("bti,btj->ij", true[:, :-1] * both[..., None], true[:, 1:])
        for step in range(1, rounds + 1):
            share, moves = self._expected(self.weights[x].sum(axis=2), real)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, x, (true - share)[:, :, None])
            slopes = (slope - decay * len(rows) * self.weights, true_moves - moves - decay * len(rows) * self.moves)
            for p, g, m, v in zip((self.weights, self.moves), slopes, *steady):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            self.weights[-1] = 0

    @staticmethod
    def _marked_up(line: str) -> tuple[list[str], list[int]]:
        """Words of a line and their tags; ``[kind|span]`` marks a span."""
        words, tags = [], []
        for part in re.split(r"(\[(?:%s)\|.*?\](?=[\s,.]|$))" % "|".join(KINDS), line):
            kind, bar, span = part[1:-1].partition("|")
            marked = bar and kind in KINDS
            if marked and words and not line[line.index(part) - 1].isspace():
                words[-1] += span  # as in name=value
                tags[-1] = TAGS.index(kind)
            elif part[:1] in (",", ".") and words:
                words[-1] += part[0]
                words += part[1:].split()
            else:
                words += (span if marked else part).split()
            tags += [TAGS.index(kind) if marked else 0] * (len(words) - len(tags))
        return words, tags

    def _numbers(self, rows: list[list[list[str]]], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of each word, padded to the longest row; names never seen count for nothing."""
        most = max((len(here) for row in rows for here in row), default=1)
        x = np.full((len(rows), size, most), len(self.names), np.int64)
        for i, row in enumerate(rows):
            for t, here in enumerate(row):
                x[i, t, : len(here)] = [self.names.get(n, len(self.names)) for n in here]
        return x, np.array([len(r) for r in rows])

    def _expected(self, score: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of each tag at each word and number of each move, by the forward and backward sums."""
        size, add = score.shape[1], np.logaddexp.reduce
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, size):
            ahead[:, t] = np.where(real[:, t, None], score[:, t] + add(ahead[:, t - 1, :, None] + self.moves, axis=1), ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            step = add(self.moves + (score[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = add(ahead[:, -1], axis=1)[:, None, None]
        pairs = ahead[:, :-1, :, None] + self.moves + (score[:, 1:] + behind[:, 1:])[:, :, None] - total[..., None]
        return np.exp(ahead + behind - total) * real[..., None], (np.exp(pairs) * real[:, 1:, None, None]).sum(axis=(0, 1))

    def _sums(self, *names: list[str]) -> np.ndarray:
        """The summed weights of each list of names; names never seen count for nothing."""
        return np.array([self.weights[[self.names.get(n, len(self.names)) for n in some]].sum(axis=0) for some in names])

    def _place(self, w: str) -> int:
        """Where ``scores`` has what a word adds for itself and for its neighbours."""
        plain, beside = _PLAIN_WORD.fullmatch(w), _beside(w)
        # Plain words differ in their length only, unless the training lines have them.
        key = (plain[1] != "", min(len(plain[1] + plain[2]) // 5, 3), plain[3]) if plain and not any(f"{step} {beside}" in self.names for step in _STEPS) else w
        if key not in self.alike:
            shape, own = _alone(w)
            self.alike[key] = at = len(self.alike) + 1
            if at == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[at] = self._sums(own, *([f"{step} {beside}", f"{step} {shape}"] for step in _STEPS))
        return self.alike[key]

    def _row(self, words: list[str]) -> np.ndarray:
        """The place of each word."""
        if len(self.places) > REMEMBERED:
            self.places = {}
        for w in set(words).difference(self.places):
            self.places[w] = self._place(w)
        return np.fromiter(map(self.places.__getitem__, words), np.int32, len(words))

    def tags(self, texts: Iterable[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of each row of words (Viterbi), rows of similar length together.

        Of each row, only the places of its words are kept, so the words of all rows are never in memory together.
        """
        if not len(self.scores) or len(self.alike) > DIFFERENT:
            self.places, self.alike = {}, {}
            self.scores = np.zeros((1024, *self.scores.shape[1:]))
            self.scores[0] = self._sums([], *([f"{step} none"] for step in _STEPS))
        rows = [self._row(words) for words in texts]
        scores = self.scores
        made: list[np.ndarray] = [np.zeros(0, np.int64)] * len(rows)
        order = sorted((i for i, r in enumerate(rows) if len(r)), key=lambda i: len(rows[i]))
        while order:
            # Padded batches hold a bounded number of words; a single long row may be larger.
            size = len(rows[order[-1]])
            some = order[-max(1, TOGETHER // size) :]
            del order[-len(some) :]
            lengths = np.array([len(rows[i]) for i in some])
            # Place 0 stands for no word, before and after each row.
            x = np.zeros((len(some), size + 3), np.int32)
            for own, i in zip(x, some):
                own[2 : len(rows[i]) + 2] = rows[i]
            score = scores[x[:, 2:-1], 0]
            for k, step in enumerate(_STEPS, 1):
                score += scores[x[:, 2 + step : 2 + step + size], k]
            best, back = score[:, 0], np.zeros((size, len(some), len(TAGS)), np.int8)
            for t in range(1, size):
                # Rows are in order of length: those from ``first`` on go on.
                first = np.searchsorted(lengths, t, "right")
                paths = best[first:, :, None] + self.moves
                back[t, :first] = np.arange(len(TAGS))
                back[t, first:] = paths.argmax(axis=1)
                best[first:] = paths.max(axis=1) + score[first:, t]
            at, path, each = best.argmax(axis=1), np.zeros((size, len(some)), np.int8), np.arange(len(some))
            for t in range(size - 1, -1, -1):
                path[t] = at
                at = back[t, each, at]
            for i, own, n in zip(some, path.T, lengths):
                made[i] = own[:n]
        return made


def _spells_address(span: str) -> bool:
    return "@" in span or bool((at := _AT.search(span)) and _DOT.search(span, at.end()))


def _holds(kind: str, span: str) -> bool:
    """Whether a span can be what the tagger takes it for."""
    digits = "".join(_DIGIT.findall(span))
    if kind == "email":
        return _spells_address(span)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    return bool(digits) if kind == "ip" else bool(span)


def _bare(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the white space and marks around it."""
    while start < end and text[start] in " \t\r\n\"'([{,.;:" and not (text[start] == "(" and ")" in text[start:end]):
        start += 1
    while start < end and text[end - 1] in " \t\r\n\"'.,;:!?]}":
        end -= 1
    return start, end


def _whole_number(span: str) -> bool:
    return len(_DIGIT.findall(span)) >= 7


def tagged_spans(tagger: SpanTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text: runs of words with one tag; a further whole phone number starts a new span."""
    found: list[list[Span]] = [[] for _ in texts]
    for i, (text, tags) in enumerate(zip(texts, tagger.tags(map(_WORD.findall, texts)))):
        free, row = 0, [m.span() for m in _WORD.finditer(text)] if tags.any() else []
        for t in np.flatnonzero(tags).tolist():
            if t < free:
                continue
            last, phone = t, TAGS[tags[t]] == "phone"
            while last + 1 < len(row) and tags[last + 1] == tags[t]:
                if phone and _whole_number(text[slice(*row[last + 1])]) and _whole_number(text[row[t][0] : row[last][1]]):
                    break
                last += 1
            free = last + 1
            start, end = row[t][0], row[last][1]
            if TAGS[tags[t]] == "secret" and 0 < (named := text[start:end].find("=")) < end - start - 1:
                start += named + 1
            found[i].append((TAGS[tags[t]], start, end))
    return found


def added_spans(text: str, plain: list[Span], tagged: list[Span]) -> list[Span]:
    """What the tagger adds to the plain spans: the parts of its spans where no plain one lies, if they hold by themselves.

    Both lists are gone through once, in order of place.
    """
    taken, at, added = sorted((a, b) for _, a, b in plain), 0, []
    for kind, start, end in tagged:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        parts, ahead = [], at
        while ahead < len(taken) and taken[ahead][0] < end:
            parts.append((start, taken[ahead][0]))
            start = max(start, taken[ahead][1])
            ahead += 1
        for part in (*parts, (start, end)):
            a, b = _bare(text, *part)
            if a < b and _holds(kind, text[a:b]):
                added.append((kind, a, b))
    return added


def example_lines() -> list[str]:
    """The marked-up lines that come with the library."""
    text = resources.files(__package__).joinpath("personal_data_examples.txt").read_text(encoding="utf-8")
    return [line for line in text.splitlines() if line and not line.startswith("#")]


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind, such as ``<email>``; spans that overlap become one."""
    out, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += (text[free:start], f"<{kind}>")
        free = max(free, end)
    return "".join(out) + text[free:]


def find_personal_data(documents: DataFrame, examples: list[str] | None = None, mask: bool = False, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``plain`` and ``spans``, the personal data in their whole ``text``.

    ``plain`` lists the spans that the patterns find, ``spans`` these and the
    ones that a conditional random field adds: phone numbers without country
    code, addresses in words, passwords and keys.  Where it overlaps a plain
    span, only the rest counts, and card numbers must pass their check digit.  Both are strings as ``listed`` makes them, with
    places in characters.  With ``mask``, ``masked_text`` is the text with each
    span replaced by its kind.  ``examples`` are the marked-up lines to train
    on; by default those that come with the library.

    A null text counts as empty and stays null when masked.  Existing columns
    of these names are replaced.
    """
    tagger = documents.sparkSession.sparkContext.broadcast(SpanTagger(example_lines() if examples is None else examples))

    def prepare():
        def step(texts):
            plain = [plain_spans(t) if t else [] for t in texts]
            tagged = tagged_spans(tagger.value, [t or "" for t in texts])
            spans = [own + added_spans(t or "", own, more) for t, own, more in zip(texts, plain, tagged)]
            made = {"plain": list(map(listed, plain)), "spans": list(map(listed, spans))}
            if mask:
                made["masked_text"] = [t and masked(t, s) for t, s in zip(texts, spans)]
            return made

        return step

    return add_columns(documents, ["text"], prepare, "plain string, spans string" + ", masked_text string" * mask, keep)
