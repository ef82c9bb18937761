"""Secret scan: credential patterns, and automata that learn what credentials look like.

The patterns find credentials that stand behind a telling name or have a known
prefix. Their values are the labelled examples from which a probabilistic
automaton is inferred: a prefix tree whose states are merged while their
continuations are statistically compatible. Every other token of the corpus
that could be a credential is then scored by the automaton, so a key that stands
alone in a text is found too.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.session import materialize

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Every access key id, long hexadecimal run and other possible credential lies in such a run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
NAMES = ("password", "passwd", "secret", "token", "api")

#: Labelled credentials that the automaton is fitted on, those with the smallest hashes.
MOST_EXAMPLES = 20_000
#: Merging ends prefix-tree states whose continuations differ with less than this chance of error.
MERGE_ALPHA = 0.05
#: Longer strings are learned from in pieces of this many symbols, so that examples are of bounded size.
PIECE = 64
#: Mean natural-log advantage per character of the automaton over ordinary text that makes a secret.
LEAST_ADVANTAGE = 0.7


def base_spans(text: str, runs: list[re.Match[str]]) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the credential patterns' matches, in code points; ``runs`` are the text's long runs."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    for run in runs:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, *run.span()) if m.end() - m.start() >= 18]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *run.span()) if m.end() - m.start() >= 16]
    return sorted(found)


def other_runs(runs: list[re.Match[str]], spans: list[tuple[int, int, int]]) -> list[re.Match[str]]:
    """The long runs that no span touches."""
    return [m for m in runs if not any(s < m.end() and e > m.start() for s, _, e in spans)] if spans else runs


def symbol_class(token: str) -> str:
    """A token with its characters reduced to classes: hex digits keep apart from other letters and digits."""
    return token.translate(_CLASSES)


_CLASSES = {i: "x" for i in range(128)}
_CLASSES |= {ord(c): "0" for c in "0123456789"} | {ord(c): "a" for c in "abcdef"} | {ord(c): "g" for c in "ghijklmnopqrstuvwxyz"}
_CLASSES |= {ord(c): "A" for c in "ABCDEF"} | {ord(c): "G" for c in "GHIJKLMNOPQRSTUVWXYZ"}
ALPHABET = "0agAGx$"


class Automaton:
    """Probabilistic automaton over symbol classes, inferred from example strings and how often each occurs.

    ``moves[state][symbol]`` is (count, next state); the symbol ``$`` ends a
    string. Examples without it are pieces of longer strings.
    """

    def __init__(self, examples: Counter[str], alpha: float = MERGE_ALPHA):
        tree: list[dict[str, list[int]]] = [{}]
        for text, times in sorted(examples.items()):
            state = 0
            for symbol in text:
                if symbol != "$" and symbol not in tree[state]:
                    tree.append({})
                move = tree[state].setdefault(symbol, [0, len(tree) - 1 if symbol != "$" else -1])
                move[0] += times
                state = move[1]
        self.moves, self.alpha = tree, alpha
        red, blue = [0], self._next(0)
        while blue:
            state = blue.pop(0)
            match = next((r for r in red if self._compatible(r, state)), None)
            if match is None:
                red.append(state)
            else:
                self._redirect(red, state, match)
            blue = sorted({n for r in red for n in self._next(r)} - set(red))

    def _next(self, state: int) -> list[int]:
        return [n for s, (_, n) in sorted(self.moves[state].items()) if s != "$"]

    def _compatible(self, a: int, b: int) -> bool:
        """Hoeffding's bound on every continuation that both states have seen."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = (sum(c for c, _ in self.moves[s].values()) for s in (a, b))
            if not n or not m:
                continue
            bound = math.sqrt(math.log(2 / self.alpha) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound >= 1:  # too few examples here and further on to tell the states apart
                continue
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(symbol), self.moves[b].get(symbol)
                if abs((x[0] if x else 0) / n - (y[0] if y else 0) / m) > bound:
                    return False
                if x and y and symbol != "$" and x[1] != y[1]:
                    todo.append((x[1], y[1]))
        return True

    def _redirect(self, red: list[int], old: int, new: int) -> None:
        for r in red:
            for move in self.moves[r].values():
                if move[1] == old:
                    move[1] = new
        todo = [(new, old)]
        while todo:  # the old state's subtree is a tree, so this ends
            a, b = todo.pop()
            for symbol, (count, after) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][0] += count
                    if symbol != "$":
                        todo.append((self.moves[a][symbol][1], after))
                else:
                    self.moves[a][symbol] = [count, after]

    def log_likelihood(self, text: str) -> float:
        """Mean natural log of each symbol's smoothed probability; unseen states are uniform."""
        state, total = 0, 0.0
        for symbol in text:
            seen = self.moves[state] if state >= 0 else {}
            n = sum(c for c, _ in seen.values())
            count, state = seen.get(symbol, (0, -1))
            total += math.log((count + 0.5) / (n + 0.5 * len(ALPHABET)))
        return total / len(text)


def fit_formats(docs: DataFrame, text_col: str = "text", most_examples: int = MOST_EXAMPLES) -> tuple[Automaton, Automaton]:
    """Automata of credential values and of ordinary tokens of the same length, from all documents.

    Both are fitted on at most ``most_examples`` distinct shapes (strings of
    symbol classes), chosen by hash, with the number of strings of each shape. The
    shapes are counted on the cluster, so that the driver's work is bounded
    whatever the size of the corpus and the length of its strings.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[bool, str]] = Counter()
            for text in batch.column(0).to_pylist():
                runs = list(LONG_RUN.finditer(text or ""))
                spans = base_spans(text or "", runs)
                for start, kind, end in spans:
                    value = ASSIGN.match(text, start)[1] if kind == 0 else text[start:end]
                    if is_mixed(value):
                        found[True, value] = 1
                for run in other_runs(runs, spans):
                    found[False, symbol_class(run[0])] += 1
            rows = sorted(found.items())
            yield pa.RecordBatch.from_arrays([pa.array([r[0][0] for r in rows], pa.bool_()), pa.array([r[0][1] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["secret", "value", "n"])

    seen = docs.select(text_col).mapInArrow(examples, "secret boolean, value string, n bigint")
    # a credential counts once however often it is repeated
    seen = seen.groupBy("secret", "value").agg(F.sum("n").alias("n")).withColumn("n", F.when(F.col("secret"), 1).otherwise(F.col("n")))
    visible = {chr(c): x for c, x in _CLASSES.items() if c > 32}
    shape = F.concat(F.when(F.col("secret"), F.translate("value", "".join(visible), "".join(visible.values()))).otherwise(F.col("value")), F.lit("$"))
    piece = F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.length("shape") - 1) / PIECE).cast("int")), lambda i: F.substring("shape", i * PIECE + 1, F.lit(PIECE))))
    shapes = seen.select("secret", shape.alias("shape"), "n").select("secret", piece.alias("shape"), "n")
    shapes = materialize(shapes.groupBy("secret", "shape").agg(F.sum("n").alias("n")))
    known, plain = (
        Automaton(Counter({r.shape: r.n for r in shapes.where(c).orderBy(F.xxhash64("shape"), "shape").limit(most_examples).collect()}))
        for c in ("secret", "not secret"))
    return known, plain


def is_mixed(token: str) -> bool:
    """Whether a token has both letters and digits, as nearly all generated credentials do."""
    return not token.isalpha() and any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", redact: bool = False) -> DataFrame:
    """Every row of ``docs`` with the spans of secrets in its whole text.

    Adds ``spans``, an array of (kind, start, end) by start, then kind, in code
    points, end exclusive. Kinds: ``assign`` (a value behind a telling name),
    ``access`` (an access key id), ``hex`` (a long hexadecimal run) and
    ``format`` (a token shaped like the corpus's credentials that no pattern
    found). With ``redact``, the text has every secret replaced by its kind in
    angle brackets. NULL text has no spans and stays NULL. Rows keep their other
    columns; repeated rows are scanned alike.
    """
    known, plain = fit_formats(docs, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            spans = [all_spans(t or "", known, plain) for t in texts]
            listed = pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in spans], SPANS)
            if redact:
                clean = pa.array([t if not x else redacted(t, x) for t, x in zip(texts, spans, strict=True)], pa.string())
                batch = batch.set_column(batch.schema.get_field_index(text_col), text_col, clean)
            yield pa.RecordBatch.from_arrays([*batch.columns, listed], [*batch.schema.names, "spans"])

    docs = docs.drop("spans")
    schema = docs.select("*", F.expr("cast(null as array<struct<kind:string,start:bigint,end:bigint>>)").alias("spans")).schema
    return docs.mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its texts replaced by its kind, and all other columns unchanged."""
    rows = docs.select(text_col, F.struct("*").alias("__row"))
    return scan_secrets(rows, text_col=text_col, redact=True).select(*[F.col(text_col) if c == text_col else F.col("__row")[c].alias(c) for c in docs.columns])


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def all_spans(text: str, known: Automaton, plain: Automaton) -> list[tuple[int, int, int]]:
    """Pattern matches, and the tokens outside them whose format is a credential's."""
    runs = list(LONG_RUN.finditer(text))
    spans = base_spans(text, runs)
    added = []
    for m in other_runs(runs, spans):
        if is_mixed(m[0]):
            shape = symbol_class(m[0])
            if known.log_likelihood(shape) - plain.log_likelihood(shape) >= LEAST_ADVANTAGE:
                added.append((m.start(), 3, m.end()))
    return sorted(spans + added)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with overlapping spans joined and each replaced by its first kind."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]
