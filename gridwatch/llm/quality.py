"""Line-first quality rules, as native column expressions.

Lines are judged one by one: odd punctuation, navigation bars and boilerplate
are removed. A document that loses too much of its text that way, or that
fails the basic rules on length and repetition, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words: space and 0x09 to 0x0D.
_BLANKS = " \t\n\v\f\r"
# Characters that count as symbols.
_SYMBOLS = "#*$%&|<>"
# The end of a sentence, perhaps inside quotes or brackets.
_SENTENCE_END = r"""[.!?:;…。！？]["'»”’)\]]*(\s|$)"""
# Separators between the entries of a menu or a breadcrumb trail.
_MENU = r"(\s[|›»·•>]\s.*){2}|^\s*[|›»·•>]\s|\s[|›»·•>]\s*$"
_SEPARATORS = r"[|›»·•>]"
# A longer line is prose that mentions page furniture.
_FURNITURE = 200
# Phrases of page furniture in English, German, French and Spanish, in lower case.
BOILERPLATE = (
    r"cookie|javascript|privacy policy|terms of (use|service)|all rights reserved|subscribe to|sign up|log ?in\b"
    r"|click here|share (this|on)|read more|lorem ipsum|licensed under|released under the|©"
    r"|alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|weiterlesen|jetzt anmelden|hier klicken"
    r"|tous droits réservés|politique de confidentialité|mentions légales|lire la suite|cliquez ici|abonnez-vous"
    r"|todos los derechos reservados|política de privacidad|aviso legal|leer más|haz clic aquí|suscríbete"
)
SHORTEST = 50
MOST_REPEATED = 50
MOST_LOST = 50


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    spaced = F.translate(text, _BLANKS, " " * len(_BLANKS))
    return F.array_remove(F.split(spaced, " "), "")


def keep_line(line: Column, boilerplate: str = BOILERPLATE) -> Column:
    """Whether a line passes every line rule. Blank lines pass.

    Punctuation: at most a tenth of its characters are symbols or exclamation
    and question marks, where these count only in a line that has three in a
    row, so that "Why?" stays; and a line of over 120 characters holds a sentence
    end. Navigation: no menu separators. Boilerplate: a line of up to 200
    characters matches ``boilerplate`` nowhere, a pattern of lower-case phrases.
    """
    symbols = F.length(line) - F.length(_without(line, _SYMBOLS))
    marks = F.length(line) - F.length(_without(line, _SYMBOLS + "!?"))
    return (
        ((marks * 10 <= F.length(line)) | ((symbols * 10 <= F.length(line)) & ~line.rlike("[!?]{3}")))
        & ((F.length(line) <= 120) | line.rlike(_SENTENCE_END))
        & ~(line.rlike(_SEPARATORS) & line.rlike(_MENU))
        & ~((F.length(line) <= _FURNITURE) & F.lower(line).rlike(boilerplate))
    )


def measured(docs: DataFrame, boilerplate: str = BOILERPLATE) -> DataFrame:
    """``docs`` (columns doc_id and text) with the measures of each text and its cleaned text.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (words inside any 3-word window that
    occurs at least twice), lost_chars (word characters in removed lines) and
    clean_text. A null text measures as an empty one and stays null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("_words", _words(text)).withColumn("_lines", F.split(text, "\n"))
    # Windows as (hash, place), so that sorting brings equal windows together.
    windows = F.transform(
        "_words", lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i"))
    )
    n_windows = F.greatest(F.size("_words") - 2, F.lit(0))
    rows = rows.withColumn("_windows", F.sort_array(F.slice(windows, F.lit(1), n_windows)))
    repeated = F.filter(
        "_windows",
        lambda x, i: (F.get("_windows", i - 1)["h"] == x["h"]) | (F.get("_windows", i + 1)["h"] == x["h"]),
    )
    rows = rows.withColumn("_places", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    # Each repeated window adds the words up to the next one, at most three.
    covered = F.transform("_places", lambda p, i: F.least(F.coalesce(F.get("_places", i + 1) - p, F.lit(3)), F.lit(3)))
    worded = F.filter("_lines", lambda x: F.length(_without(x, _BLANKS)) > 0)
    rows = rows.withColumn("_solid", F.length(_without(text, _BLANKS))).withColumn("_worded", worded).withColumn("_kept", F.filter("_lines", lambda x: keep_line(x, boilerplate)))
    clean = F.array_join("_kept", "\n")
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.col("_solid").cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
        (F.col("_solid") - F.length(_without(clean, _BLANKS))).cast("long").alias("lost_chars"),
        F.when(F.col("text").isNotNull(), clean).alias("clean_text"),
    )
    # A generator keeps later filters above it. Pushed below, they would repeat all of this inside each other.
    return rows.select(*docs.columns, F.inline_outer(F.array(measures)))


def quality(
    docs: DataFrame, most_lost: int = MOST_LOST, carry: tuple[str, ...] = (), boilerplate: str = BOILERPLATE
) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, kept and clean_text.

    base_failed: under 50 words, or over half of the words lie in repeated
    3-word windows. kept: not base_failed, and at most ``most_lost`` percent
    of the word characters lay in removed lines. Null and empty texts fail.
    Repeated rows are judged alike, and long texts are judged whole. For pages
    in other languages, pass their phrases as ``boilerplate``. Columns named in ``carry`` follow
    unchanged, others are ignored.
    """
    carried = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in carry)).alias("carried")
    rows = measured(docs.select("doc_id", F.col("text").cast("string").alias("text"), carried), boilerplate).drop("text")
    failed = (F.col("n_words") < SHORTEST) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    kept = ~F.col("base_failed") & (100 * F.col("lost_chars") <= most_lost * F.col("word_chars"))
    rows = rows.withColumn("base_failed", failed).withColumn("kept", kept)
    return rows.select(*(c for c in rows.columns if c != "carried"), *(F.col(f"carried.{c}") for c in carry))
