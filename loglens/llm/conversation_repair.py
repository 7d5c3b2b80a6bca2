"""Mend the role order of conversations by the cheapest edits.

A good conversation is empty or has a system turn at most, then user and
assistant in turn. Each conversation becomes a signature with one symbol for
each turn: its role and its fault. Signatures are read from their ends into one
automaton, where endings that leave the same choices share a node; what is left
to pay and the best next edit are worked out once for each node and state of the
grammar, then looked up by all conversations.
"""

from __future__ import annotations

import hashlib
from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import global_rank

#: Roles s(ystem), u(ser), a(ssistant) and o(ther) of sound, cut-off, blank and repeated turns.
SYMBOLS = "suaoSUAO01234567"
FAULTS = ("sound", "truncated", "blank", "duplicate")
#: What came last: nothing, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: By what came last: the role that a new or changed turn gets, and the roles that may follow.
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWS = ({0: SYSTEM, 1: USER}, {1: USER}, {2: ASSISTANT}, {1: USER})
INITIALS = " sua"
KEPT, CHANGED, DELETED, INSERTED, CUT_OFF = 0, 1, 2, 5, 5
#: Turns put together at a time.
PIECE = 4096


class Endings:
    """The automaton of all signature endings met so far."""

    def __init__(self):
        self.nodes: list[tuple[tuple, tuple]] = []  # cost left and best edit, by state
        self.ids: dict = {}
        self.before: dict = {}
        self.end, _ = self._node([(0, ""), (10**9, "I"), (10**9, "I"), (0, "")])

    def _node(self, best: list[tuple[int, str]]) -> tuple[int, int]:
        """The node with these choices, insertions added, and what all its costs have on top."""
        for state in (USER, START, SYSTEM, ASSISTANT):  # an assistant turn needs a user turn first
            best[state] = min(best[state], (INSERTED + best[NEXT[state]][0], "I"))
        least = min(cost for cost, _ in best)
        node = tuple(cost - least for cost, _ in best), tuple(edit for _, edit in best)
        if node not in self.ids:
            self.ids[node] = len(self.nodes)
            self.nodes.append(node)
        return self.ids[node], least

    def extend(self, symbol: str, node: int) -> tuple[int, int]:
        """The node of an ending with ``symbol`` put before it, and the cost that adds in every state."""
        if (symbol, node) not in self.before:
            fault, role = divmod(SYMBOLS.index(symbol), 4)
            rest, best = self.nodes[node][0], []
            for state in range(4):
                ways = [(DELETED + rest[state], "D")]
                if fault < 2:
                    ways.append((CHANGED + CUT_OFF * fault + rest[NEXT[state]], "R"))
                    if role in FOLLOWS[state]:
                        ways.append((KEPT + CUT_OFF * fault + rest[FOLLOWS[state][role]], "K"))
                best.append(min(ways))
            self.before[symbol, node] = self._node(best)
        return self.before[symbol, node]

    def repair(self, signature: str) -> tuple[int, list[str]]:
        """The cost, and for each turn its edit behind the insertions before it, each with the resulting role."""
        path, cost, node = array("l", [self.end]), 0, self.end
        for symbol in reversed(signature):
            node, more = self.extend(symbol, node)
            path.append(node)
            cost += more
        cost, state, edits, waiting, at = cost + self.nodes[node][0][START], START, [], "", 0
        while edit := self.nodes[path[len(signature) - at]][1][state]:
            if edit == "D":
                role = "-"
            else:
                state = FOLLOWS[state][SYMBOLS.index(signature[at]) % 4] if edit == "K" else NEXT[state]
                role = INITIALS[state]
            waiting += edit + role
            if edit != "I":
                edits.append(waiting)
                waiting, at = "", at + 1
        if waiting:
            edits[-1] += waiting
        return cost, edits


def _symbol(role: Column, text: Column) -> Column:
    kind = F.instr(F.lit("sua"), F.substring(role, 1, 1))
    kind = F.when((role == "") | (kind == 0), 3).otherwise(kind - 1)
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 2)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 1).otherwise(0))
    return F.substring(F.lit(SYMBOLS), (fault * 4 + kind + 1).cast("int"), F.lit(1))


def ordered_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(id, turn, role, text, rank), numbered through all conversations without gathering one in a task."""
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    return global_rank(rows, [F.col(c).asc_nulls_first() for c in ("id", "turn", "role", "text")])


def repairs(ordered: DataFrame) -> DataFrame:
    """One row for each conversation: first_rank, gaps, fault counts, illegal, cost, audit and the edits of its turns."""
    text_hash = [F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")]
    firsts = (ordered.select("id", "role", "rank", *text_hash).groupBy("id", "role", "high", "low")
              .agg(F.min("rank").alias("rank")).select("rank", F.lit(True).alias("new")))
    symbol = _symbol(F.col("role"), F.col("text"))
    # A repeated turn that is not blank moves on to the last four symbols.
    repeated = F.translate(symbol, SYMBOLS[:8], SYMBOLS[12:] * 2)
    marked = (ordered.select("id", "rank", "turn", symbol.alias("sound"), repeated.alias("repeated"))
              .join(firsts, "rank", "left")
              .withColumn("symbol", F.when(F.col("new"), F.col("sound")).otherwise(F.col("repeated"))))
    pieces = (marked.groupBy("id", F.floor(F.col("rank") / PIECE).alias("piece"))
              .agg(F.min("rank").alias("rank"), F.min("turn").alias("low"), F.max("turn").alias("high"),
                   F.size(F.collect_set("turn")).cast("long").alias("turns"),
                   F.array_sort(F.collect_list(F.struct("rank", "symbol"))).alias("symbols"))
              .withColumn("symbols", F.array_join("symbols.symbol", "")))
    whole = pieces.groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("rank", "symbols", "low", "high", "turns"))).alias("pieces"))

    def mend(batches):
        endings = Endings()
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"id": row["id"], **_mended(endings, row["pieces"])} for row in batch.to_pylist()], schema=kind)

    numbers = ["first_rank", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = pa.schema([("id", pa.int64()), *[(n, pa.int64()) for n in numbers], ("audit", pa.string()),
                      ("edits", pa.list_(pa.string()))])
    return whole.mapInArrow(mend, f"id long, {', '.join(f'{n} long' for n in numbers)}, audit string, edits array<string>")


def _mended(endings: Endings, pieces: list[dict]) -> dict:
    signature = "".join(p["symbols"] for p in pieces)
    known = [p for p in pieces if p["turns"]]
    distinct = sum(p["turns"] for p in known) - sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
    roles = signature.translate(str.maketrans(SYMBOLS, "suao" * 4))
    cost, edits = endings.repair(signature)
    faults = {name: sum(map(signature.count, SYMBOLS[4 * i:4 * i + 4])) for i, name in enumerate(FAULTS) if i}
    return {"first_rank": pieces[0]["rank"], **faults, "cost": cost, "edits": edits,
            "gaps": known[-1]["high"] - known[0]["low"] + 1 - distinct if known else 0,
            "illegal": len(roles) - 1 - sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "audit": "".join(edits)[::2]}


def repaired_turns(ordered: DataFrame, mended: DataFrame) -> DataFrame:
    """(id, first_rank, rank, step, edit, role, text) of all turns that stay or are new, in the order of rank and step."""
    edits = (mended.select("first_rank", F.posexplode("edits").alias("at", "edits"))
             .select("first_rank", (F.col("first_rank") + F.col("at")).alias("rank"), "edits"))
    steps = (ordered.join(edits, "rank")
             .select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"))).alias("step", "pair"))
             .withColumn("edit", F.substring("pair", 1, 1)).where("edit <> 'D'"))
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.endswith("pair", F.lit("u")), "user").otherwise("assistant")
    return steps.select("id", "first_rank", "rank", "step", "edit", role.alias("role"),
                        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def text_digests(turns: DataFrame) -> DataFrame:
    """(first_rank, sha256) over the lines ``role:text`` of each conversation, read in order without holding them."""
    def digest(batches):
        key, state = None, None
        for batch in batches:
            out = []
            for first, line in zip(batch["first_rank"].to_pylist(), batch["line"].to_pylist()):
                if first != key:
                    if key is not None:
                        out.append((key, state.hexdigest()))
                    key, state = first, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int64()),
                                              pa.array([o[1] for o in out], pa.string())], ["first_rank", "sha256"])
        if key is not None:
            yield pa.RecordBatch.from_pydict({"first_rank": [key], "sha256": [state.hexdigest()]})

    lines = turns.select("first_rank", "rank", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("first_rank").sortWithinPartitions("first_rank", "rank", "step")
            .mapInArrow(digest, "first_rank long, sha256 string"))


def conversation_report(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Faults of each conversation, its cheapest repair and a digest of the repaired turns.

    Turns are taken by number, null ones first, then role and text. A turn is
    blank without visible text, duplicate if its role and text came before, or
    truncated if it does not end in one of ``.!?``; the first that holds
    counts. Keeping a turn is free, changing its role to user or assistant
    costs 1, deleting it 2, a new empty turn 5 and a truncated turn that stays
    5. Blank and duplicate turns must go. ``audit`` has the initials of keep,
    rerole, delete and insert in order; equal costs are settled by its
    letters. Null roles and texts are empty, a null id is a conversation of
    its own, and an empty table gives an empty one.
    """
    ordered = ordered_turns(turns, id_col, turn_col, role_col, text_col)
    mended = repairs(ordered).checkpoint()
    digests = text_digests(repaired_turns(ordered, mended))
    return mended.join(digests, "first_rank", "left").select(
        "id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
