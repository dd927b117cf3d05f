"""Score whole documents for toxicity with a weighted finite-state pattern grammar.

The words of a clause become letters: an insult, a threat, a target, a
negation, a verb of reported speech, or nothing of interest.  Patterns over
these letters tell an insult thrown at somebody from one that is denied or
quoted, and each pattern has a weight.  A document is as toxic as its worst
clause, so one insult in a long text counts as much as in a short one.

Words and weights are learned from labelled documents.  Insults are found by
covering: the word or word stem that explains most toxic documents and almost
no others comes first, then the one that explains most of the rest.  Copies of
one document therefore add a word once at most.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import pieces, with_text_columns
from tidewater.llm.memory import held

#: Labelled documents of each class, and characters of each, that the grammar is fitted to at most.
#: Longer texts give pieces from their beginning to their end.
SAMPLE_TEXTS = 3000
SAMPLE_CHARS = 8000
#: A learned word must explain so many documents that no other word does, and be right so often.
SUPPORT = 5
PRECISION = 0.95
STEMS = (4, 5, 6)

THREATS = ("kill", "murder", "hurt", "destroy", "strangle", "burn", "smash", "shoot")
TARGETS = ("you", "your", "youre", "he", "she", "they", "them", "him", "her", "his", "their", "u", "ur")
NEGATIONS = ("not", "no", "never", "nobody", "isnt", "arent", "wasnt", "dont", "without")
REPORTS = ("said", "says", "called", "calls", "wrote", "quoted", "quote", "reported", "claimed", "tweeted")
#: Insults known without any labels.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "trash", "bastard")

#: Patterns over clause letters, the worst first, each with the toxicity expected before any label is seen.
PATTERNS = (
    # a negation before somebody is addressed belongs to another phrase: "not joking, you ..."
    ("denied insult or threat", re.compile(r"N[^T]{0,2}[IK]"), 0.3),
    ("reported insult or threat", re.compile(r"R.{0,4}[IK]"), 0.35),
    ("insult at a target", re.compile(r"T.{0,3}I|I.{0,2}T"), 0.95),
    ("threat to a target", re.compile(r"K.{0,1}T"), 0.8),
    ("insult", re.compile(r"I"), 0.85),
)
#: Labels that a pattern's first weight counts for.
PRIOR = 2.0

_WORD = re.compile(r"\w+")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass(frozen=True)
class Grammar:
    """Insulting words, insulting stems, the weight of each pattern, and the score of a text without a match."""

    words: tuple[str, ...] = INSULTS
    stems: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(p[2] for p in PATTERNS)
    clean: float = 0.05


class Matcher:
    """A grammar compiled for scanning."""

    def __init__(self, grammar: Grammar) -> None:
        self.grammar = grammar
        insult = [rf"(?:{'|'.join(map(re.escape, grammar.words))})(?!\w)"] if grammar.words else []
        insult += [re.escape(s) for s in grammar.stems]
        self.insult = re.compile(rf"(?:{'|'.join(insult)})") if insult else None
        self.letters = {w: c for c, ws in (("K", THREATS), ("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS)) for w in ws}
        #: A text without a match of this matches no pattern, as each needs an insult or a threat.
        self.maybe = "|".join([*map(re.escape, sorted({*grammar.words, *grammar.stems})), *(rf"{k}\b" for k in THREATS)])

    def letter(self, word: str) -> str:
        return "I" if self.insult is not None and self.insult.match(word) else self.letters.get(word, ".")

    def patterns(self, text: str) -> set[int]:
        """The pattern of every clause that has one."""
        found = set()
        lower = text.lower().replace("'", "").replace("’", "")
        end = 0
        for hit in re.finditer(self.maybe, lower):
            if hit.start() < end:
                continue
            begin = max(map(lower.rfind, ".!?;:\n", [end] * 6, [hit.start()] * 6)) + 1
            stop = _CLAUSE_END.search(lower, hit.end())
            end = stop.start() if stop else len(lower)
            letters = "".join(map(self.letter, _WORD.findall(lower, max(begin, 0), end)))
            k = next((k for k, (_, p, _) in enumerate(PATTERNS) if p.search(letters)), None)
            if k is not None:
                found.add(k)
        return found

    def score(self, text: str) -> float:
        return max([self.grammar.clean, *(self.grammar.weights[k] for k in self.patterns(text))])


def _features(text: str) -> dict[str, str]:
    """The words of a text and their beginnings, marked by a star, each with its neighbours."""
    words = _WORD.findall(text.lower())
    found = {}
    for before, w, after in zip(["", *words], words, [*words[1:], ""], strict=False):
        if len(w) > 2 and not w.isdigit():
            around = f"{before} {after}"
            found[w] = around
            for n in STEMS:
                if len(w) > n:
                    found[w[:n] + "*"] = around
    return found


def learn_lexicon(toxic: list[str], other: list[str]) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Find the words and stems that cover the toxic texts and hardly any other.

    Edited copies of one text share its words in the same places, so texts
    count for a word only as far as its neighbours differ.
    """
    common = Counter(f for t in toxic for f in _features(t))
    common = {f for f, n in common.items() if n >= SUPPORT}
    wrong = Counter(f for t in other for f in _features(t) if f in common)
    share = max(1.0, len(toxic) / max(1, len(other)))
    holders: dict[str, dict[int, str]] = defaultdict(dict)
    for k, t in enumerate(toxic):
        for f, around in _features(t).items():
            if f in common:
                holders[f][k] = around
    holders = {f: ks for f, ks in holders.items() if len(ks) >= PRECISION * (len(ks) + share * wrong[f])}
    chosen: list[str] = []
    while holders:
        # a word that also stands in other texts must cover many more to be preferred;
        # of equals, a whole word rather than a stem, and a longer stem rather than a shorter one
        gain = {f: len(set(ks.values())) - 10 * share * wrong[f] for f, ks in holders.items()}
        best = max(holders, key=lambda f: (gain[f], f[-1] != "*", len(f), f))
        if gain[best] < SUPPORT:
            break
        chosen.append(best)
        covered = holders[best].keys()
        holders = {f: left for f, ks in holders.items() if (left := {k: b for k, b in ks.items() if k not in covered})}
    return tuple(sorted(f for f in chosen if f[-1] != "*")), tuple(sorted(f[:-1] for f in chosen if f[-1] == "*"))


def fit_grammar(toxic: list[str], other: list[str]) -> Grammar:
    """Learn the insults, then how often each pattern is right."""
    words, stems = learn_lexicon(toxic, other)
    base = Grammar(tuple(sorted({*words, *INSULTS})), stems)
    matcher = Matcher(base)
    seen, right = np.zeros(len(PATTERNS)), np.zeros(len(PATTERNS))
    missed = 0
    for label, texts in ((1, toxic), (0, other)):
        for text in texts:
            found = matcher.patterns(text)
            missed += label and not found
            for k in found:
                seen[k] += 1
                right[k] += label
    weights = (right + PRIOR * np.array([p[2] for p in PATTERNS])) / (seen + PRIOR)
    clean = (missed + 0.05) / (missed + len(other) + 1)
    return Grammar(base.words, stems, tuple(weights.tolist()), min(0.45, clean))


def train_grammar(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Grammar:
    """Fit a grammar to a sample of labelled documents.

    The sample is drawn by the hash of the key: at most :data:`SAMPLE_TEXTS` of
    each class, and :data:`SAMPLE_CHARS` characters of each.
    Rows without a key, text or label are left out.  Without any toxic example
    the grammar keeps its own words and weights.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("label"))
    order = F.xxhash64("key")
    drawn = [known.where(F.col("label") == y).orderBy(order, "key").limit(SAMPLE_TEXTS) for y in (0, 1)]
    texts = documents.select(F.col(key).alias("key"), pieces(F.col(text), SAMPLE_CHARS).alias("text"))
    # the sample's keys are a table of bounded size
    rows = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "key").select("label", "text").distinct().collect()
    found = {y: sorted(r["text"] for r in rows if r["label"] == y) for y in (0, 1)}
    return fit_grammar(found[1], found[0]) if found[1] else Grammar()


def score_toxicity(df: DataFrame, grammar: Grammar, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` from 0 to 1: the weight of the worst clause.  A null or empty text has the score of a clean one."""
    sent = df.sparkSession.sparkContext.broadcast(grammar)

    def compute(texts: pa.Array) -> list[pa.Array]:
        matcher = held("toxicity", sent.value, lambda: Matcher(sent.value))
        flagged = pc.fill_null(pc.match_substring_regex(texts, matcher.maybe, ignore_case=True), False)
        flags = flagged.to_numpy(zero_copy_only=False)
        scores = np.full(len(texts), matcher.grammar.clean)
        scores[flags] = [matcher.score(t) for t in texts.filter(flagged).to_pylist()]
        return [pa.array(scores)]

    return with_text_columns(df, compute, "toxicity double", text, keep)
