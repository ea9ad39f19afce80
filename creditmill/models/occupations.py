"""Normalize free-text job titles to occupations, using a vocabulary built from the titles themselves.

A title's occupation is its head noun: `Sr. Fleet Clerk II` and `Clerk, Payroll` are both clerks. The head noun is the
last word of the first phrase, unless that word is not a standalone title in the portfolio and another of its words is.
A rare word within one edit of a much more frequent word is treated as a typo of it.
All steps operate on distinct titles and words and avoid pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.money import ratio
from creditmill.functions.status import CLOSED_STAGES, status_in
from creditmill.metrics.measures import is_charged_off, loan_count
from creditmill.operators.joins import join_lookup
from creditmill.workspace import checkpointed

NOT_GIVEN = "(not given)"
EMPLOYER_NAME = "(employer name)"
OTHER = "(other)"

# Placeholder values that indicate a missing title.
PLACEHOLDERS = ("null", "none", "n a", "na", "unknown")

# Seniority levels and employment types. These never identify an occupation, regardless of position.
SENIORITY_MODIFIERS = (
    "acting",
    "ii",
    "iii",
    "iv",
    "interim",
    "jr",
    "junior",
    "relief",
    "senior",
    "sr",
    "temp",
)

# Ranks are only modifiers when they precede a noun, but can also be the head noun.
RANK_WORDS = ("apprentice", "chief", "deputy", "head", "lead", "trainee")

ABBREVIATIONS = {
    "acct": "accountant",
    "admin": "administrator",
    "asst": "assistant",
    "atty": "attorney",
    "coord": "coordinator",
    "cpa": "accountant",
    "dir": "director",
    "eng": "engineer",
    "engr": "engineer",
    "exec": "executive",
    "lpn": "nurse",
    "mech": "mechanic",
    "mgr": "manager",
    "mngr": "manager",
    "rep": "representative",
    "rn": "nurse",
    "supv": "supervisor",
    "supvr": "supervisor",
    "tech": "technician",
}

# Company name endings, since many borrowers enter their employer instead of a job title. A legal suffix always
# indicates a company; the keywords do so only when the title contains no occupation.
LEGAL_SUFFIXES = ("co", "company", "corp", "corporation", "inc", "llc", "llp", "ltd")
COMPANY_KEYWORDS = (
    "associates",
    "bank",
    "foods",
    "group",
    "industries",
    "partners",
    "works",
)

# Phrases are delimited by punctuation, a dash next to a space, or a preposition as in `director of sales`.
PHRASE_DELIMITER_PATTERN = r"[,;:/(|]|\s[-–—]|[-–—]\s|\s(?:of|for|at|in|de)\s"

# A correction must be at least this many times as frequent as the typo.
_TYPO_FREQUENCY_RATIO = 5

# A typo appears on at most this many loans plus this share of the correction's loans. Above that, it is a real word.
_SLIP_LOANS, _SLIP_SHARE = 5, 0.03

# Minimum loan count for a word to qualify as an occupation, regardless of portfolio size.
MIN_LOANS = 3


def _words(text: Column) -> Column:
    """Tokenize lowercase text and expand abbreviations. Drop seniority modifiers and single letters if other words remain."""
    abbreviation_map = F.map_from_arrays(
        F.lit(list(ABBREVIATIONS)), F.lit(list(ABBREVIATIONS.values()))
    )
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)
    content_words = F.filter(
        words, lambda word: ~word.isin(*SENIORITY_MODIFIERS) & (F.length(word) > 1)
    )
    return F.transform(
        F.when(F.size(content_words) > 0, content_words).otherwise(words),
        lambda word: F.coalesce(abbreviation_map[word], word),
    )


def _parse_titles(titles: DataFrame) -> DataFrame:
    """Add each title's `words`, its positional `head` noun (null if it has no words) and a standalone flag, `alone`."""
    title = F.lower("emp_title")
    words = F.col("words")
    head = F.col("head")
    first_phrase = F.get(
        F.filter(
            F.split(title, PHRASE_DELIMITER_PATTERN),
            lambda phrase: phrase.rlike(r"\p{L}{2}"),
        ),
        0,
    )
    last_word = F.try_element_at(words, F.lit(-1))
    positional_head = F.when(last_word.isin(*LEGAL_SUFFIXES), last_word).otherwise(
        F.try_element_at(_words(first_phrase), F.lit(-1))
    )
    return (
        titles.withColumn("words", _words(title))
        .withColumn(
            "head",
            F.when(
                ~F.array_join(words, " ").isin(*PLACEHOLDERS),
                F.coalesce(positional_head, last_word),
            ),
        )
        .withColumn(
            "alone", F.array_except(words, F.lit(list(RANK_WORDS))) == F.array(head)
        )
    )


def _symmetric_delete_hashes(word: Column) -> Column:
    """Hash the word and its single-character deletions. Words one edit or transposition apart share a hash."""
    positions = F.sequence(F.lit(1), F.length(word))
    deletion_hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(word, F.lit(""), pos, F.lit(1)))
    )
    return F.array_append(
        F.when(F.length(word) > 1, deletion_hashes).otherwise(F.array()),
        F.xxhash64(word),
    )


def _build_vocabulary(titles: DataFrame) -> DataFrame:
    """Map each `head` to its spell-corrected `word` and count the loans with that word as a standalone title."""
    heads = titles.filter(F.isnotnull("head")).groupBy("head")
    heads = heads.agg(
        F.sum("loans").alias("loans"),
        F.sum(F.col("loans") * F.col("alone").cast("int")).alias("solo"),
    )
    neighbour_loans = F.col("neighbour.loans")
    is_typo = F.col("loans") <= F.least(
        neighbour_loans / _TYPO_FREQUENCY_RATIO,
        _SLIP_LOANS + neighbour_loans * _SLIP_SHARE,
    )
    return (
        heads.withColumn("key", F.explode(_symmetric_delete_hashes(F.col("head"))))
        .withColumn(
            "neighbour",
            F.max(F.struct("loans", "head")).over(Window.partitionBy("key")),
        )
        .groupBy("head", "loans", "solo")
        .agg(F.max("neighbour").alias("neighbour"))
        .withColumn(
            "word", F.when(is_typo, F.col("neighbour.head")).otherwise(F.col("head"))
        )
        .select(
            "head", "word", F.sum("solo").over(Window.partitionBy("word")).alias("solo")
        )
    )


def map_titles_to_occupations(
    titles: DataFrame, min_loans: int = MIN_LOANS
) -> DataFrame:
    """Add an `occupation` column to a table with one row per `emp_title` and its `loans` count."""
    parsed = checkpointed(_parse_titles(titles))
    word = F.col("word")
    candidates = F.posexplode(
        F.array_prepend(F.coalesce("words", F.array()), F.col("head"))
    ).alias("at", "head")
    corrected = join_lookup(
        parsed.select(*titles.columns, candidates),
        _build_vocabulary(parsed),
        ["head"],
        spread_by="emp_title",
    )
    is_positional_head = F.col("at") == 0
    is_standalone = (F.col("solo") >= min_loans).eqNullSafe(True)
    is_confident_match = is_positional_head & (
        is_standalone | word.isNull() | word.isin(*LEGAL_SUFFIXES)
    )
    best_matches = corrected.filter(is_positional_head | is_standalone).groupBy(
        *titles.columns
    )
    best_matches = checkpointed(
        best_matches.agg(
            F.max(F.struct(is_confident_match, "solo", word))["word"].alias("word")
        )
    )
    common_words = (
        best_matches.groupBy("word")
        .agg((F.sum("loans") >= min_loans).alias("is_common"))
        .filter("is_common")
    )
    occupation = (
        F.when(word.isNull(), NOT_GIVEN)
        .when(word.isin(*LEGAL_SUFFIXES, *COMPANY_KEYWORDS), EMPLOYER_NAME)
        .when(F.col("is_common"), word)
        .otherwise(OTHER)
    )
    return join_lookup(
        best_matches, common_words, ["word"], spread_by="emp_title"
    ).select(occupation.alias("occupation"), *titles.columns)


def with_occupation(loans: DataFrame) -> DataFrame:
    """Add an `occupation` column derived from each loan's `emp_title`."""
    loans = checkpointed(loans)
    occupation_lookup = map_titles_to_occupations(
        loans.groupBy("emp_title").agg(loan_count())
    ).drop("loans")
    return join_lookup(loans, occupation_lookup, ["emp_title"], spread_by="id")


def occupation_titles(loans: DataFrame, min_loans: int = MIN_LOANS) -> DataFrame:
    """Return each raw job title with its occupation and its total, closed and charged-off loan counts."""
    titles = (
        loans.dropDuplicates(["id"])
        .groupBy("emp_title")
        .agg(
            loan_count(),
            F.count_if(status_in(*CLOSED_STAGES)).alias("closed_loans"),
            F.count_if(is_charged_off()).alias("charged_off_loans"),
        )
    )
    return map_titles_to_occupations(titles, min_loans)


def occupation_groups(loans: DataFrame, min_loans: int = MIN_LOANS) -> DataFrame:
    """Aggregate title counts, loan counts and charge-off rates (overall and for closed loans) by occupation."""
    count_columns = ["loans", "closed_loans", "charged_off_loans"]
    return (
        occupation_titles(loans, min_loans)
        .groupBy("occupation")
        .agg(
            F.count("emp_title").alias("titles"),
            F.max(F.struct("loans", "emp_title"))["emp_title"].alias("commonest_title"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .withColumn("charge_off_rate", ratio("charged_off_loans", "loans"))
        .withColumn(
            "closed_charge_off_rate", ratio("charged_off_loans", "closed_loans")
        )
    )
