"""Secrets in texts, found by one automaton that stands for all rules.

A rule is a head, such as a keyword with its separator, and a run of allowed
characters after it that must reach a least length. The rules' expressions become
one nondeterministic automaton; subset construction and minimisation turn it into
arrays of transitions, and one pass over a text's bytes tells which rules match in
which lines. Only there do the rules' own expressions fix where a secret starts
and ends: leftmost first, without overlap within a rule, as long as possible.

A null or empty text has no secrets. Rules are ASCII; any other character ends a
run. Spans count code points, and their end is exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``head`` and then at least ``least`` characters of the class ``run``.

    With ``until`` the secret goes on to the next place of that text, also on a later line.
    """

    kind: str
    head: str
    run: str
    least: int
    until: str = ""

    @cached_property
    def expression(self) -> re.Pattern[bytes]:
        return re.compile(f"{self.head}({self.run}+)".encode())

    def spans(self, line: bytes) -> list[tuple[int, int]]:
        found = ((m.span(), m.span(m.lastindex)) for m in self.expression.finditer(line))
        return [whole for whole, (start, end) in found if end - start >= self.least]


#: Assigned passwords and keys, cloud access keys, long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
)
#: Also tokens that name their provider, signed web tokens, addresses with a password, private keys.
RULES = (
    *BASE_RULES,
    Rule("provider", "(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk_live_|rk_live_|npm_)", "[A-Za-z0-9_-]", 16),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ", "[A-Za-z0-9_.-]", 20),
    Rule("url", r"://[A-Za-z0-9._%+-]*:[A-Za-z0-9._%+!$&*=~-]+@", "[A-Za-z0-9.-]", 1),
    Rule("private", "-----BEGIN [A-Z0-9\x20]*PRIVATE KEY", "-", 5, "-----END"),
)


class _Nfa:
    """States with moves on sets of bytes and moves on nothing."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tokens, start: int, fold: bool = False) -> int:
        """Append parsed expression ``tokens`` after ``start``; the state where they end."""
        for code, value in tokens:
            if code in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start].append((_bytes(value if code is op.IN else [(code, value)], fold), end))
            elif code is op.SUBPATTERN:
                end = self.add(value[3], start, fold or bool(value[1] & re.IGNORECASE))
            elif code is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[first := self.state()]
                    self.free[start].append(first)
                    self.free[self.add(branch, first, fold)].append(end)
            elif code is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, fold)
                end = self.state()
                self.free[start].append(end)
                if most is op.MAXREPEAT:
                    self.free[again := self.state()]
                    self.free[end].append(again)
                    self.free[self.add(inner, again, fold)].append(end)
                else:
                    for _ in range(most - least):
                        start = self.add(inner, start, fold)
                        self.free[start].append(end)
            else:
                raise ValueError(f"rules cannot hold {code}")
            start = end
        return start

    def reach(self, states) -> frozenset[int]:
        found, ahead = set(states), list(states)
        while ahead:
            new = [x for x in self.free[ahead.pop()] if x not in found]
            found.update(new)
            ahead += new
        return frozenset(found)


def _bytes(items, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    for code, value in items:
        found.update(range(value[0], value[1] + 1) if code is op.RANGE else [value])
    return frozenset(found | ({ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())} if fold else set()))


def _furthest(states: set[int], step_of: dict[int, tuple[int, int]]) -> set[int]:
    """Of the states within one rule's run, only the furthest: whatever the others find, it finds no later."""
    most: dict[int, int] = {}
    for rule, step in (step_of[s] for s in states if s in step_of):
        most[rule] = max(step, most.get(rule, 0))
    return {s for s in states if s not in step_of or most[step_of[s][0]] == step_of[s][1]}


class Automaton:
    """Tells which rules match in a line of bytes, in one pass for all of them."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        nfa, ends, step_of = _Nfa(), {}, {}
        root = nfa.state()
        for i, rule in enumerate(rules):
            state = nfa.add(_parser.parse(rule.head), root)
            # A head is telling enough; counting every run as well would multiply the states.
            for step in range(1 if rule.head else rule.least):
                state = nfa.add(_parser.parse(rule.run), state)
                step_of[state] = (i, step)
            ends[state] = 1 << i
        sets = sorted({on for moves in nfa.moves for on, _ in moves}, key=sorted)
        groups: dict[tuple[bool, ...], int] = {}
        self.classes = bytes(groups.setdefault(tuple(b in on for on in sets), len(groups)) for b in range(256))
        start = nfa.reach([root])
        numbers, order, table = {start: 0}, [start], []
        for states in order:  # grows while it is read
            table.append(row := [])
            moves = [move for s in states for move in nfa.moves[s]]
            for group in range(len(groups)):
                byte = self.classes.index(group)
                target = nfa.reach(_furthest({end for on, end in moves if byte in on}, step_of) | {root})
                if target not in numbers:
                    numbers[target] = len(order)
                    order.append(target)
                row.append(numbers[target])
        found = np.array([sum(ends.get(s, 0) for s in states) for states in order])
        self._minimise(np.array(table), found)

    def _minimise(self, table: np.ndarray, found: np.ndarray) -> None:
        """Merge states that no further byte can tell apart, and put those that report a match last."""
        block = np.unique(found, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == block.max():
                break
            block = finer
        reports = np.zeros(block.max() + 1, np.int64)
        reports[block] = found
        place = np.empty(len(reports), np.int64)
        place[np.argsort(reports > 0, kind="stable")] = np.arange(len(reports))
        width, rows = table.shape[1], np.zeros((len(reports), table.shape[1]), np.int64)
        rows[place[block]] = place[block[table]] * width
        self.next, self.start = rows.ravel().tolist(), int(place[block[0]]) * width
        self.reporting = int((reports == 0).sum()) * width
        self.reports = {int(p) * width: int(r) for p, r in zip(place, reports, strict=True) if r}

    def matching(self, line: bytes) -> int:
        """The rules that match in a line, as bits."""
        step, state, reporting, found = self.next, self.start, self.reporting, 0
        for group in line.translate(self.classes):
            state = step[state + group]
            if state >= reporting:
                found |= self.reports[state]
        return found

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """All secrets of a text as (start, end, kind), by start and then in the rules' order."""
        found, at = [], 0
        for line in (text or "").encode("ascii", "replace").split(b"\n"):
            if rules := self.matching(line):
                found += [(at + a, at + b, i) for i, rule in enumerate(self.rules) if rules >> i & 1 for a, b in rule.spans(line)]
            at += len(line) + 1
        for place, (a, b, i) in enumerate(found):
            if until := self.rules[i].until:
                end = text.find(until, b)
                found[place] = (a, end + len(until) if end >= 0 else len(text), i)
        return [(a, b, self.rules[i].kind) for a, b, i in sorted(found, key=lambda x: (x[0], x[2]))]


def redact(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with every secret replaced by its kind in brackets; overlapping ones become one."""
    if not spans:
        return text
    parts, at, shown = [], 0, 0
    for start, end, kind in spans:
        if start >= shown:
            parts += [text[at:start], f"[{kind}]"]
        at = shown = max(shown, end)
    return "".join([*parts, text[at:]])


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])


def secrets_in(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text column as an array of (start, end, kind)."""
    automaton = Automaton(rules)

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind"), x, strict=True)) for x in automaton.spans(t)] for t in texts.to_pylist()], pa.list_(_SPAN))

    return scan(text)


def redacted(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """A text column with its secrets replaced; a null stays null."""
    automaton = Automaton(rules)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t, automaton.spans(t)) for t in texts.to_pylist()], pa.string())

    return clean(text)
