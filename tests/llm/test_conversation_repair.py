"""Repairs equal those found by trying every edit. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from loglens.llm import conversation_repair
from loglens.llm.conversation_repair import SYMBOLS, Endings, conversation_report

GOOD = re.compile(r"(s?(ua)+)?")


def by_trial(signature: str) -> tuple[int, str, str]:
    """The least (cost, audit, roles) over all edits of a short signature, with two insertions at most at each place."""
    options = []
    for symbol in signature:
        fault, role = divmod(SYMBOLS.index(symbol), 4)
        ways = [(2, "D", "")]
        if fault < 2:
            ways += [(5 * fault, "K", "suao"[role]), (1 + 5 * fault, "R", "u"), (1 + 5 * fault, "R", "a")]
        options += [[(0, "", ""), *[(5 * len(i), "I" * len(i), i) for i in ("u", "a", "ua", "au")]], ways]
    options.append(options[0] if signature else [(0, "", "")])
    found = []
    for ways in itertools.product(*options):
        roles = "".join(w[2] for w in ways)
        if GOOD.fullmatch(roles):
            found.append((sum(w[0] for w in ways), "".join(w[1] for w in ways), roles))
    return min(found)


def test_cheapest_edits_of_short_signatures():
    endings = Endings()
    pick = random.Random(5)
    signatures = ["".join(s) for n in (1, 2) for s in itertools.product(SYMBOLS[:10], repeat=n)]
    signatures += ["".join(pick.choices(SYMBOLS[:13], k=3)) for _ in range(150)]
    for signature in signatures:
        cost, edits = endings.repair(signature)
        steps = "".join(edits)
        assert (cost, steps[::2], steps[1::2].replace("-", "")) == by_trial(signature), signature
    assert len(endings.nodes) < 100


def report_by_hand(rows):
    """The report of one conversation, from its (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, signature = set(), ""
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\f\r")
        fault = 2 if not shown else 3 if (role, text) in seen else int(shown[-1] not in ".!?")
        seen.add((role, text))
        signature += SYMBOLS[4 * fault + "sua".find(role[:1] or "?") % 4]
    cost, edits = Endings().repair(signature)
    lines, at = [], 0
    for edit in edits:
        for kind, role in zip(edit[::2], edit[1::2]):
            name = {"u": "user", "a": "assistant"}.get(role)
            if kind == "I":
                lines.append(f"{name}:")
            else:
                _, old, text = rows[at]
                lines += [f"{old if kind == 'K' else name}:{text}"] if kind != "D" else []
                at += 1
    roles, turns = [r[1][:1] or "?" for r in rows], {r[0] for r in rows} - {None}
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            "blank": sum(s in SYMBOLS[8:12] for s in signature), "duplicate": sum(s in SYMBOLS[12:] for s in signature),
            "truncated": sum(s in SYMBOLS[4:8] for s in signature),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": "".join(edits)[::2].replace("-", ""),
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_conversations_with_all_faults(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE", 7)  # long conversations are put together from pieces
    pick = random.Random(3)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(pick.choice([1, 2, 5, 9, 40])):
            rows.append((conv, pick.choice([None, turn, turn, turn, turn // 2, turn * 3]),
                         pick.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
                         pick.choice(["Yes.", "No!\n", f"Turn {turn}?", f"Turn {turn} stops he", " \t", "", None, "é.  "]), 0))
    rows.append((99, 1, "user", "long. " * 50_000, 0))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rank int")
    got = {r["id"]: {k: v for k, v in r.asDict().items() if k != "id"} for r in conversation_report(turns).collect()}
    for conv in {r[0] for r in rows}:
        assert got[conv] == report_by_hand([r[1:4] for r in rows if r[0] == conv]), conv
    assert len(got) == 62
    assert conversation_report(turns.where("false")).count() == 0
