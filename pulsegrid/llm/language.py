"""Language identification: first the family, then the language within it.

Related languages share most of their letter patterns, so one classifier over
all of them spends itself on telling families apart.  Here one set of linear
support vector machines picks the family; within it there is one machine for
each pair of languages, and the language that wins most pairs is picked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.grams import character_grams, counts_matrix, mean_scores
from pulsegrid.llm.words import PLAIN, SPACE, Words, text_blocks

UNKNOWN = "und"
#: ISO 639-1 codes of close relatives; any other code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nl", "nn", "no", "nb", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indic": ["as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sa", "si", "ur"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "semitic": ["am", "ar", "he", "mt"],
    "uralic": ["et", "fi", "hu"],
}
#: Only letters count: ASCII letters, lower-cased, and other characters' bytes.
LETTERS = PLAIN.copy()
LETTERS[65:91] += 32
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = SPACE
BITS = 12
GRAMS = (1, 2, 3)


def family(code: str) -> str:
    return next((name for name, codes in FAMILIES.items() if code in codes), code)


def _features(part) -> list[tuple[np.ndarray, np.ndarray]]:
    return [character_grams(part, n, BITS) for n in GRAMS]


def train_machine(shares: np.ndarray, positive: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights and bias of a linear SVM: hinge loss, by averaged subgradient steps.

    Both classes weigh the same.  Margins are scaled to a median size of 1.
    """
    x = np.append(shares, np.ones((len(shares), 1), dtype=np.float32), axis=1)
    y = np.where(positive, 1, -1).astype(np.float32)
    pull = y * np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w, mean, penalty = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), np.float32(1e-4)
    for t in range(1, rounds + 1):
        wrong = y * (x @ w) < 1
        w += ((pull * wrong) @ x - penalty * w) / (penalty * np.float32(t + 100))
        mean += (w - mean) / np.float32(t)
    return mean / max(float(np.median(np.abs(x @ mean))), 1e-9)


def gram_chances(total: np.ndarray, texts: int) -> np.ndarray:
    """Logarithms of each gram's share in texts whose shares add up to `total`.

    A part of the chances is dealt evenly, so that new grams have some too:
    as much as one more text would have, and a twenty-fifth at least.
    """
    even = max(0.04, 1 / (texts + 1))
    return np.log((1 - even) * total / max(texts, 1) + even / total.shape[-1])


def usual_fit(shares: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Gram chances of a language, how well its texts fit them, and a single gram's variance.

    Each text is held against the others, as a new one would be.  The fit is
    the lower quartile: wrong labels and groups of similar texts hardly move it.
    """
    shares = shares[shares.any(axis=1)]
    total = shares.sum(axis=0, dtype=np.float64)
    chances = gram_chances(total, len(shares))
    fits = [float(row @ gram_chances(np.maximum(total - row, 0), len(shares) - 1)) for row in shares]
    odds = np.exp(chances)
    return chances, float(np.quantile(fits, 0.25)) if fits else -np.inf, float(odds @ chances ** 2 - (odds @ chances) ** 2)


def has_letter(part: Words) -> np.ndarray:
    """Whether each row of a block holds a letter of any script."""
    ascii_letters = np.append(0, np.cumsum((part.data >= 97) & (part.data <= 122) & (part.raw < 128)))
    starts = np.append(0, part.text_ends[:-1])
    found = ascii_letters[part.text_ends] > ascii_letters[starts]
    for row in np.flatnonzero(~found & (part.counts > 0)).tolist():
        text = part.raw[starts[row]:part.text_ends[row]].tobytes().decode()
        found[row] = any(map(str.isalpha, text))
    return found


@dataclass
class LanguageModel:
    """One column of gram weights per machine: first one a family, then one a pair.

    `pairs` holds the places of two relatives in `languages`; a positive
    margin of their machine speaks for the first.

    `chances`, `usual` and `variance` hold what `usual_fit` finds for each language.
    """

    weights: np.ndarray
    bias: np.ndarray
    families: list[str]
    languages: list[str]
    pairs: list[tuple[int, int]]
    chances: np.ndarray
    usual: np.ndarray
    variance: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], codes: list[str]) -> LanguageModel:
        """Learn from texts and their language codes."""
        shares = [counts_matrix(_features(part), 1 << BITS, part.rows)
                  for part in text_blocks(pa.array(texts, pa.string()), LETTERS)]
        shares = np.concatenate([np.empty((0, 1 << BITS), dtype=np.float32), *shares])
        code = np.array(codes, dtype=object)
        # A text that occurs many times would fit its own copies.
        once = np.zeros(len(texts), dtype=bool)
        once[list({(c, t): k for k, (c, t) in enumerate(zip(codes, texts))}.values())] = True
        fits = [usual_fit(shares[once & (code == language)]) for language in sorted(set(codes))]
        # Rare grams weigh as much as frequent ones.
        scale = 1 / np.sqrt(shares.mean(axis=0) + 1e-6) if len(shares) else np.ones(1 << BITS, np.float32)
        shares *= scale
        of = np.array([family(c) for c in codes], dtype=object)
        families, languages = sorted(set(of)), sorted(set(codes))
        machines = [train_machine(shares, of == f) for f in families]
        pairs = [(i, j) for i, j in combinations(range(len(languages)), 2) if family(languages[i]) == family(languages[j])]
        for i, j in pairs:
            both = (code == languages[i]) | (code == languages[j])
            machines.append(train_machine(shares[both], code[both] == languages[i]))
        table = np.array(machines).reshape(len(machines), -1).T if machines else np.zeros((len(scale) + 1, 0))
        return cls(table[:-1] * np.asarray(scale)[:, None], table[-1], families, languages, pairs,
                   np.array([f[0] for f in fits]), np.array([f[1] for f in fits]), np.array([f[2] for f in fits]))

    def predict(self, part) -> tuple[list[str], np.ndarray]:
        """The language of each row of a block and a score from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * part.rows, np.zeros(part.rows)
        margin = mean_scores(_features(part), self.weights, part.rows) + self.bias
        of_family, of_pair = np.split(margin, [len(self.families)], axis=1)
        first = of_family.argmax(axis=1)
        kin = np.array([[family(x) == f for x in self.languages] for f in self.families])
        won = np.zeros((part.rows, len(self.languages)))
        closest = np.full_like(won, np.inf)
        for k, (i, j) in enumerate(self.pairs):
            for language, against in ((i, of_pair[:, k]), (j, -of_pair[:, k])):
                won[:, language] += against > 0
                closest[:, language] = np.minimum(closest[:, language], against)
        # Of languages that win as many pairs, the one whose closest pair is clearest.
        ranked = np.where(kin[first], won + 0.5 * np.tanh(closest), -np.inf)
        second = ranked.argmax(axis=1)
        sure = np.minimum(of_family.max(axis=1), closest[np.arange(part.rows), second])
        some = has_letter(part)
        return ([self.languages[k] if s else UNKNOWN for k, s in zip(second, some)],
                np.where(some, 1 / (1 + np.exp(-3 * np.clip(sure, -9, 9))), 0.0))

    def fit_to(self, part, names: list[str]) -> np.ndarray:
        """How likely each row's grams are in the named language, against its usual texts.

        1 is as likely as there, 0.5 half as likely.  Three standard errors
        are added, since a short text can be unusual by chance; its grams
        overlap, so a third of them count.  Rows of no language have 0.
        """
        known = np.array([name != UNKNOWN for name in names], dtype=bool)
        if not known.any():
            return np.zeros(part.rows)
        of = np.array([self.languages.index(name) if name != UNKNOWN else 0 for name in names])
        total, count = np.zeros(part.rows), np.zeros(part.rows)
        for row, bucket in _features(part):
            total += np.bincount(row, weights=self.chances[of[row], bucket], minlength=part.rows)
            count += np.bincount(row, minlength=part.rows)
        count = np.maximum(count, 1)
        over = total / count + 3 * np.sqrt(3 * self.variance[of] / count) - self.usual[of]
        return np.where(known, np.exp(np.minimum(over, 0)), 0.0)


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", per_language: int = 500,
                       sample: int = 20_000, longest: int = 1 << 15) -> LanguageModel:
    """Learn from at most `per_language` labelled texts of each language, `sample` in all.

    The sample is the same on each run.  It is taken among texts of up to
    `longest` bytes, which bounds what the driver holds; rows without text
    or language are not used.
    """
    rows = docs.select(F.col(text_col).alias("body"), F.col(lang_col).alias("code"),
                       F.xxhash64(id_col, text_col).alias("draw"))
    rows = rows.where(F.col("code").isNotNull() & (F.octet_length("body") <= longest))
    # Draws are even, so the lowest few of a common language lie below a bound
    # that its number of texts gives; no task has to rank all of them.
    share = F.col("draw") / float(1 << 64) + 0.5
    counts = rows.groupBy("code").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "code").limit(sample)
    low = rows.select("code", "draw").join(F.broadcast(counts), "code").where(share * F.col("n") <= 4 * per_language)
    rank = F.row_number().over(Window.partitionBy("code").orderBy("draw"))
    picked = low.withColumn("place", rank).where(F.col("place") <= per_language)
    # At most `sample` pairs meet the texts, so those need not be shuffled.
    picked = picked.orderBy("place", "code", "draw").limit(sample).select("code", "draw").distinct()
    texts = rows.join(F.broadcast(picked), ["code", "draw"], "left_semi").orderBy("code", "draw").limit(sample).collect()
    return LanguageModel.fit([r["body"] for r in texts], [r["code"] for r in texts])


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      out_col: str = "lang_pred", score_col: str = "lang_score",
                      fit_col: str | None = None) -> DataFrame:
    """The documents, all columns unchanged, with language and score added.

    Whole texts are read.  A null text or one without a letter is `und` with
    score 0.  The score compares the learned languages with each other; a
    text in none of them shows in `fit_col`, if named: from 0 to 1, how
    likely its letter patterns are against usual texts of the language found.
    A column that already has one of the new names is replaced.
    """
    added = [out_col, score_col, *([fit_col] if fit_col else [])]
    docs = docs.drop(*added)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, fits = [], [np.empty(0)], [np.empty(0)]
            for part in text_blocks(batch.column(text_col), LETTERS, 1 << 18):
                name, score = model.predict(part)
                names += name
                scores.append(score)
                if fit_col:
                    fits.append(model.fit_to(part, name))
            new = [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(fits))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new[:len(added)]], [*batch.schema.names, *added])

    schema = docs.select("*", *(F.lit(x).alias(c) for c, x in zip(added, ("", 0.0, 0.0)))).schema
    return docs.mapInArrow(found, schema)
