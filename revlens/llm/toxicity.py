"""Score texts for toxicity with a weighted finite-state grammar over clauses.

Small transducers read a clause word by word. One weighs insults and threats;
the others follow targets ("you"), negation ("not an ...") and reported speech
("... called them an ..."), and scale the weight of what comes within their
reach. Their composition reads each clause once, and a text's score comes from
the sum over its clauses.

The words of insult are learned from labelled texts as word beginnings, since
languages inflect them; the grammar's other word lists are given below.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import with_ids

#: Labelled texts that the words of insult are learned from, at most.
MAX_LABELLED = 20_000

# Function words in English, German, French and Spanish, by what they do in a clause.
WORDS = {
    "target": "you your yours him her them du dich dir dein ihr euch sie tu te toi vous ton usted ti tú ellos",
    "negation": "not never no isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás ni",
    "report": "said says called wrote quoted allegedly sagte nannte schrieb dit écrit appelé dijo llamó escribió",
    "threat": "kill murder strangle stab töte töten umbringen tuerai égorger matar mataré apuñalar",
}
CLASS = {w: name for name, words in WORDS.items() for w in words.split()}

#: What a document without any matching clause scores, in log odds, and the weight of a threat.
NO_MATCH = -4.0
THREAT = 5.0

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_BEGINNINGS = range(3, 13)


@dataclass(frozen=True)
class Transducer:
    """Reads word classes; after ``opens`` it scales what follows for ``reach`` words."""

    opens: str
    scale: dict[str, float]
    reach: int

    def step(self, state: int, kind: str) -> tuple[int, float]:
        """The next state and the factor for the weight of this word."""
        factor = self.scale.get(kind, 1.0) if state else self.scale.get("without " + kind, 1.0)
        return (self.reach if kind == self.opens else max(0, state - 1)), factor


#: A threat counts only near a target; negated and reported abuse weighs less.
GRAMMAR = (
    Transducer("target", {"insult": 1.2, "without threat": 0.0}, 6),
    Transducer("negation", {"insult": 0.75, "threat": 0.3}, 4),
    Transducer("report", {"insult": 0.75, "threat": 0.5}, 12),
)


@lru_cache(100_000)
def composed(states: tuple[int, ...], kind: str) -> tuple[tuple[int, ...], float]:
    """One step of all transducers of the grammar at once."""
    steps = [t.step(s, kind) for t, s in zip(GRAMMAR, states)]
    return tuple(s for s, _ in steps), math.prod(f for _, f in steps)


class Scorer:
    """Scores texts, given the weight of each word beginning; ``$`` ends whole words."""

    def __init__(self, insults: dict[str, float]):
        import ahocorasick
        self.insults = insults
        self.cues = ahocorasick.Automaton()
        for cue in {*(w.rstrip("$") for w in insults), *WORDS["threat"].split()}:
            self.cues.add_word(cue, len(cue))
        self.cues.make_automaton()

    def kind(self, word: str) -> tuple[str, float]:
        weight = max((self.insults.get(b, 0.0) for b in (*(word[:k] for k in _BEGINNINGS), word + "$")), default=0.0)
        if weight:
            return "insult", weight
        kind = CLASS.get(word, "other")
        return kind, THREAT if kind == "threat" else 0.0

    def clause(self, text: str) -> float:
        """The weight of one clause in lower case."""
        words = [self.kind(w) for w in _WORD.findall(text)]
        total, both = 0.0, []
        for order in (words, words[::-1]):  # "you ..." and "... you"
            states, weights = (0,) * len(GRAMMAR), []
            for kind, weight in order:
                states, factor = composed(states, kind)
                weights.append(weight * factor)
            both.append(weights)
        for (kind, _), before, after in zip(words, both[0], both[1][::-1]):
            total += max(before, after) if kind == "threat" else before
        return total

    def score(self, text: str) -> float:
        """From 0 to 1; only clauses that hold an insult or a threat are read."""
        text = text.lower()
        total, done = NO_MATCH, 0
        for last, length in self.cues.iter(text):
            begin = last + 1 - length
            if begin < done or begin and text[begin - 1].isalpha():
                continue
            start = max((text.rfind(c, done, begin) for c in ".!?;:\n"), default=-1) + 1
            end = _CLAUSE_END.search(text, last + 1)
            end = end.start() if end else len(text)
            total += self.clause(text[max(start, done):end])
            done = end
        return 1 / (1 + math.exp(-min(total, 30.0)))


def learn_insults(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> dict[str, float]:
    """Word beginnings that mark texts labelled 1, with their log odds.

    A beginning counts if at least 2 % of the toxic texts (and five) have it and
    hardly any other text. Of several beginnings of the same words the best
    stays, the longest among equals. Copies of a text count once; null labels
    and texts don't count. Without toxic texts, nothing is learned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter({"": 0}), Counter({"": 0}))
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(_WORD.findall(text.lower()))
                found[label].update({w[:k] for w in words for k in _BEGINNINGS if k <= len(w)}
                                    | {w + "$" for w in words} | {""})
            keys = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), *[pa.array([c[k] for k in keys], pa.int64()) for c in found]], ["part", "clean", "toxic"])

    texts = (labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
             .select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["text"]))
    counts = texts.mapInArrow(count, "part string, clean long, toxic long").groupBy("part").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    kept = counts.where("part = '' OR toxic >= 5 AND toxic > 9 * clean").collect()
    sums = next(((r.clean, r.toxic) for r in kept if r.part == ""), (0, 0))
    parts = [(r.toxic - 9 * r.clean, len(r.part), r.part, r.toxic, r.clean) for r in kept
             if r.part and r.toxic >= 0.02 * sums[1]]
    chosen: dict[str, float] = {}
    for _, _, part, toxic, clean in sorted(parts, reverse=True):
        word = part.rstrip("$")
        if not any(word.startswith(c.rstrip("$")) or c.startswith(word) for c in chosen):
            chosen[part] = math.log((toxic + 0.5) / (sums[1] + 1) * (sums[0] + 1) / (clean + 0.5))
    return chosen


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Texts with their labels, at most ``max_labelled``, chosen by a hash of the id."""
    some = labels.dropna(subset=[id_col]).dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(max_labelled)
    some = some.persist()
    return with_ids(docs.dropna(subset=[id_col]), some.select(id_col)).join(F.broadcast(some), id_col)


def score_toxicity(docs: DataFrame, insults: dict[str, float], text_col: str = "text") -> DataFrame:
    """Replace the text column by ``score``; null and empty texts score as texts without a match."""
    rest = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(insults)
        for batch in batches:
            scores = [scorer.score(t or "") for t in batch.column(len(rest)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], [*rest, "score"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in rest)
    return docs.select(*rest, text_col).mapInArrow(run, fields + "score double")
