"""Detect credentials in documents using three fixed regex patterns and a randomness score.

Detection runs entirely as built-in expressions during the document scan: there is no shuffle, and
no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import text_or_empty, training_sample
from tillbook.llm.expressions import let, running
from tillbook.llm.markov import RandomnessModel

# Finding kinds, in tie-break order for findings with the same start offset.
KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
_HEX_KEY = "[0-9a-f]{32,}"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Words commonly used in source code identifiers.
_CODE_WORDS = """
    get set add remove create update delete find load save read write open close start stop parse
    build check handle request response client server user account session config default manager
    service factory provider context buffer stream file path name value index count size length
    error exception message event listener callback result status type class object instance list
    map array string number table column query connection timeout retry max min total current next
    window button view model controller component element style background display application
""".split()


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 20,
    min_log_ratio: float = 0.25,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add or replace a ``secrets`` column with each row's findings, sorted by start offset.

    A finding has ``kind``, plus ``start`` and exclusive ``end`` in code points. Findings of the
    same kind never overlap, and those with the same start are ordered by kind:

    - ``assign``: a value of 8 or more characters assigned to a password, secret, token or API key;
      with ``whole_assignments``, the finding starts at the variable name instead of the value;
    - ``access``: ``AKIA`` followed by at least 12 uppercase letters or digits;
    - ``hex``: 32 or more lowercase hexadecimal digits;
    - ``random``: ``min_length`` or more key characters, not contained in one of the above, whose
      log-likelihood ratio under the model exceeds ``min_log_ratio`` per character.

    Null and empty texts have no findings. Each row is scanned in full and independently, so null
    ids and duplicate rows have no effect. Empty input returns no rows.
    """
    text = text_or_empty()

    def looks_random(value: Column) -> Column:
        return model.score(value) > min_log_ratio * F.length(value)

    def is_long_enough(value: Column) -> Column:
        return F.length(value) >= _MIN_ASSIGNED_CHARS

    findings = F.concat(
        _find_matches(
            text, "assign", _ASSIGNMENT, 2, is_long_enough, whole_assignments
        ),
        _find_matches(text, "access", _ACCESS_KEY),
        _find_matches(text, "hex", _HEX_KEY),
        _find_matches(
            text, "random", f"{_KEY_CHARACTER}{{{min_length},}}", 0, looks_random
        ),
    )
    return docs.withColumn(
        "secrets", let(F.sort_array(findings), _deduplicate_findings)
    )


def bootstrap_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic training samples (``value``, ``is_random``) from an unlabelled corpus.

    Samples at most ``max_documents`` ids. Each word trigram yields one ordinary identifier in a
    common naming convention, and its digest yields one random string in a common encoding.
    """
    trigrams = F.regexp_extract_all(
        text_or_empty(), F.lit(r"\b[A-Za-z]++(?: [A-Za-z]++){2}"), 0
    )
    sample = training_sample(docs, "doc_id", max_documents)
    trigrams = sample.select(F.explode(trigrams).alias("triple"))

    def choose_by_hash(options: list[Column | str], salt: int) -> Column:
        index = F.pmod(F.hash("triple", F.lit(salt)), F.lit(len(options)))
        return F.elt(index + 1, *map(F.lit, options))

    digits = F.pmod(F.xxhash64("triple"), F.lit(10**16)).cast("string")
    code_words = F.concat_ws(
        " ", *(choose_by_hash(_CODE_WORDS, salt) for salt in range(3))
    )
    suffixed_words = F.concat_ws(" ", code_words, F.left(digits, F.lit(4)))
    words = choose_by_hash(
        [F.lower("triple"), F.lower("triple"), code_words, suffixed_words], 3
    )
    identifiers = [
        F.replace(case_fn(words), F.lit(" "), F.lit(separator))
        for case_fn, separators in ((F.lower, "_-/"), (F.initcap, "-"), (F.upper, "_"))
        for separator in ("", *separators)
    ]
    digest = F.sha2("triple", 256)
    base64 = F.base64(F.unhex(F.left(digest, F.lit(60))))
    base62 = F.translate(base64, "+/", "")
    random_strings = [digest, base64, F.translate(base64, "+/", "-_"), base62]
    random_strings += [F.upper(digest), F.upper(base62), F.lower(base62)]
    labelled = [
        choose_by_hash([*identifiers, digits], 4),
        F.lit(False),
        choose_by_hash(random_strings, 5),
        F.lit(True),
    ]
    return trigrams.select(F.stack(F.lit(2), *labelled).alias("value", "is_random"))


def _find_matches(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    predicate: Callable[[Column], Column] = lambda _: F.lit(True),
    whole_match: bool = False,
) -> Column:
    """Return findings for the leftmost regex matches whose ``group`` satisfies ``predicate``.

    The group must end the match. With ``whole_match``, the predicate still tests the group, but the
    finding spans the full match. Spark returns matches and the gaps between them but no offsets, so
    these are computed as a cumulative sum of lengths.
    """

    def build_finding(match: Column, value: Column, end: Column) -> Column:
        start = end - F.length(match if whole_match else value)
        rank = F.lit(KINDS.index(kind))
        finding = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        return F.when(predicate(value), finding)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        pairs = F.zip_with(matches, values, lambda match, value: F.array(match, value))
        findings = F.array_compact(
            F.zip_with(pairs, ends, lambda x, end: build_finding(x[0], x[1], end))
        )
        return F.when(F.size(matches) > 0, findings).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _deduplicate_findings(findings: Column) -> Column:
    """Label sorted findings by kind, and drop ``random`` findings contained in earlier ones."""

    def label_finding(finding: Column, prev_max_end: Column) -> Column:
        kind = F.lit(list(KINDS))[finding["rank"]]
        start = finding["start"].alias("start")
        end = finding["end"].alias("end")
        is_new = (kind != "random") | (finding["end"] > prev_max_end)
        return F.when(is_new, F.struct(kind.alias("kind"), start, end))

    prev_max_ends = running(F.array_prepend(findings["end"], 0), F.greatest)
    return F.array_compact(F.zip_with(findings, prev_max_ends, label_finding))
