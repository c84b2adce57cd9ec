"""Quality rules: a threshold table compiled into one projection of built-in functions.

Each rule bounds one ratio of a document. The ratios, the base counts and the verdict are columns of a
single ``select``: one scan, no shuffle, no user function, so the job's speed is that of reading the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.text import BLANKS, WORD, let, whole_text

SYMBOLS = "#*$%&|<>"

# Very frequent function words of the languages whose texts must hold enough of them.
JUDGED_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "by", "this", "be",
    "at", "from", "or", "an", "der", "die", "und", "das", "von", "zu", "mit", "den", "ist", "nicht", "ein", "eine",
    "für", "auf", "sich", "le", "la", "les", "et", "des", "est", "un", "une", "du", "que", "dans", "pour", "qui",
    "par", "sur", "au", "el", "los", "las", "y", "en", "de", "se", "del", "por", "con", "no", "una", "su", "para",
)
# Function words that tell an unlabelled text in another language with Latin letters; words that are common in the languages above are left out.
OTHER_WORDS = tuple(
    "het een niet zijn voor il di che è per sono della gli não os da em dos și în nu este din pentru och att det som på är av "
    "og er af ikke að í á sem ja ei että oli ovat myös mutta see kui ning az és hogy nem egy volt ez w z na się nie że jest od przez "
    "v je jako jsou při sú ako su za koji kao ir kad yra iš buvo kaip kas ar par uz lai ve və bir bu için üçün ile ilə olarak gibi "
    "yang ini itu dengan untuk dari tidak pada và của là có được cho không một những trong các ya wa kwa katika ang ng sa mga ay "
    "të dhe në një për eta ez bat dira agus yn mae els amb és kaj".split()
)
OTHER_SHARE = 0.03


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= ratio <= high``."""

    ratio: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_share", low=0.03),
    Rule("repeated_line_share", high=0.5),
)


# Up to this many distinct repeated windows are looked up in a plain list; more are found by sorting.
SHORT_LIST = 32


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in ``words``.

    Windows are compared by a 64-bit hash. Sorting the hashes puts equal windows side by side, so the
    work per document is n log n however repetitive it is.
    """
    at_end = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), F.lit(1), at_end
    )

    def positions(h: Column) -> Column:
        repeated = let(F.sort_array(h), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i - 1))))
        where = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        twin = lambda s, x, j: F.coalesce(x["h"] == F.get(s, j)["h"], F.lit(False))
        by_sort = let(
            F.sort_array(where), lambda s: F.filter(s, lambda x, j: twin(s, x, j - 1) | twin(s, x, j + 1))
        )
        found = lambda r: (
            F.when(F.size(r) == 0, F.slice(where, 1, 0))
            .when(F.size(r) <= SHORT_LIST, F.filter(where, lambda x: F.array_contains(r, x["h"])))
            .otherwise(by_sort)
        )
        return F.sort_array(F.transform(let(repeated, found), lambda x: x["i"]))

    # Each repeated window adds its three words, less those that the window before it has covered.
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    add = lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last"))
    return F.aggregate(let(windows, positions), start, add)["n"]


def _other_language(words: Column, body: Column, lang: Column) -> Column:
    """Whether the text is in a language that the list of function words says nothing about.

    Its label or its script tells; a text with Latin letters and no label is told by function words of other languages.
    """
    code = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0))
    label = F.when(~code.isin("", "und"), code)
    letters = F.regexp_replace(body, r"\P{L}+", "")
    other_script = 2 * F.length(F.regexp_replace(letters, r"\p{IsLatin}+", "")) > F.length(letters)
    found = F.size(F.filter(words, lambda w: F.lower(w).isin(*OTHER_WORDS)))
    return F.coalesce(~label.isin(*JUDGED_LANGUAGES), F.lit(False)) | other_script | (label.isNull() & (found >= OTHER_SHARE * F.size(words)))


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: counts, ratios, ``base_failed`` and ``kept``.

    A null or empty text has zero words and fails. Documents under 50 words, or with more than half of
    their words in repeated 3-word windows, fail whatever the rules say; the others are kept if they
    pass every rule. The bound on stop words holds only for languages whose function words are listed; a column
    ``lang`` with language codes is used if there is one. Rows are independent, so repeated rows and ids get equal reports, and all input columns
    stay as they are (a column named ``quality`` is replaced).
    """
    body = whole_text(text)
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        )

    def verdict(c: Column) -> Column:
        words = F.greatest(c["n_words"], F.lit(1))
        ratios = {
            "mean_word_length": c["word_chars"] / words,
            "symbols_per_word": c["n_symbols"] / words,
            "stop_word_share": c["n_stop_words"] / words,
            "repeated_line_share": c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
        }
        failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        # The language is looked at only where a text has too few stop words.
        within = lambda r: ratios[r.ratio].between(r.low, r.high) | (other_language if r.ratio == "stop_word_share" else F.lit(False))
        passed = reduce(Column.__and__, map(within, rules), F.lit(True))
        base = [c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return F.struct(
            *base, *(v.alias(k) for k, v in ratios.items()), failed.alias("base_failed"), (~failed & passed).alias("kept")
        )

    words = F.array_remove(F.split(body, BLANKS), "")
    other_language = _other_language(words, body, F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string"))
    return docs.withColumn("quality", let(let(words, counts), verdict))


# Characters of scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, Japanese kana, Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns unchanged.

    Chinese, Japanese, Thai and other text without spaces is judged as if a blank followed every second character
    and every punctuation mark, so that its words can be counted.
    """
    spaced = F.regexp_replace(text, f"({UNSPACED}{{2}}(?={UNSPACED}{{2}})|[。，、；：？！])", "$1 ")
    judged = docs.withColumn("_judged", F.when(F.col(text).rlike(UNSPACED), spaced).otherwise(F.col(text)))
    return quality_report(judged, rules, "_judged").where("quality.kept").select(*[F.col(f"`{c}`") for c in docs.columns])
