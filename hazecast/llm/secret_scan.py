"""Detect and redact credentials: a broad regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib and compiled to a SQL expression. A scan is a single pass with no shuffle or Python UDF.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from hazecast.errors import EmptyStageError
from hazecast.llm.columns import (
    sql_let,
    restore_columns,
    sql_string_literal,
    stash_columns,
    text_column,
)
from hazecast.operators.fitted_trees import Tree, read_trees
from hazecast.operators.frames import evaluate_once_sql
from hazecast.storage.scratch import cached

REDACTED = "[REDACTED]"

# Number of context characters on each side of a candidate.
_CONTEXT_CHARS = 40

# Keywords that indicate a credential, a benign identifier and an example, respectively.
_CREDENTIAL_WORDS = "password|passwd|passphrase|pass|pwd|secret|token|key|authorization|auth|credentials?|bearer"
_BENIGN_WORDS = r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|uuid|id|version|number|order|card|file"
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder"

# Matches a private key of any length through its END line, or through its last line if the key is truncated.
_PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z0-9]++ ){0,3}PRIVATE KEY(?: BLOCK)?-----(?:"
    r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----"
    r"|(?:(?:\s|\\[rn])*+(?:(?:Version|Comment|Proc-Type|DEK-Info): [^\r\n\\]*+|[A-Za-z0-9+/=]{16,}+"
    r"""|[A-Za-z0-9+/=]++(?=[ \t]*+(?:[\r\n\\"']|\z))))++)"""
)
# Matches the entire quoted value assigned to a credential keyword.
_QUOTED_VALUE = (
    rf"""(?<=[A-Za-z])(?=["']?[ \t]*+[=:])(?<=(?i:{_CREDENTIAL_WORDS}))["']?[ \t]*+[=:][ \t]*+"""
    r"""(?:"(?:[^"\\\r\n]|\\.){6,}+(?=")|'(?:[^'\\\r\n]|\\.){6,}+(?='))"""
)
_URL_PASSWORD = r"""(?<=:)(?!//)[^\s:@"']{4,}+(?=@)"""
_PADDING = r"(?:={1,2}(?![^\s,;&]))?"
_ASSIGNED_VALUE = (
    r"""(?:(?<=[=:])|(?<=[srSR][ \t])(?<=(?i:bearer|(?:password|secret|token|key) is)[ \t]))[ \t]*+["']?"""
    r"""(?!//)[^\s"'`,;:=&<>(){}\[\]]{6,}(?<!\.)""" + _PADDING
)
# Matches a long token that is not a plain word. Anchored to the token start so that the lookahead stays linear-time.
_LONG_CODE = (
    r"(?<![+/-])(?=[\w+/-][a-z_+/-]*+[A-Z0-9])[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}"
    + _PADDING
)
_CANDIDATE_PATTERN = sql_string_literal(
    rf"(?<!\w)(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_CODE})|{_QUOTED_VALUE}"
)

# A lookbehind cannot span unbounded whitespace, so each match includes this prefix before its value.
_VALUE_PREFIX = sql_string_literal(r"""^(?:["']?[ \t]*+[=:][ \t]*+["']|[ \t]*+["']?)""")

# Publicly documented key prefixes of common providers.
_PROVIDER_KEY_PREFIX = r"^[/-]*(A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_|eyJ|-----BEGIN)"

# Words commonly found in identifiers, settings and placeholders.
DICTIONARY = (
    "access account address admin api application array auth base buffer build cache change class client code config "
    "connection content context controller count create current data database default delete demo disabled document "
    "dummy element enabled environment error event example exception factory false field file first format function "
    "get handler header here hidden image index input insert item key last length list local manager max message "
    "method model name none null number object optional output page pass password path placeholder private "
    "production provider public read redacted replace request required resource response result sample secret server "
    "service session set settings size source state status string system table test text the this time todo token "
    "true type unknown update user value version view with word write your"
).split()


def _match_ratio_sql(pattern: str, expr: str = "value") -> str:
    return f"1 - length(regexp_replace({expr}, {sql_string_literal(pattern)}, '')) / greatest(length({expr}), 1)"


def _match_flag_sql(expr: str, pattern: str) -> str:
    return f"double({expr} RLIKE {sql_string_literal(pattern)})"


# Model features, derived from a candidate's ``value``, the text ``before`` and ``after`` it, and the document ``path``.
FEATURES = {
    "length": "length(value)",
    "transitions": "regexp_count(value, '[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+') / greatest(length(value), 1)",
    "variety": "size(array_distinct(split(value, ''))) / greatest(least(length(value), 16), 1)",
    "digits": _match_ratio_sql("[0-9]"),
    "capitals": _match_ratio_sql("[A-Z]"),
    "separators": _match_ratio_sql(r"[-_./@]"),
    "dictionary_coverage": _match_ratio_sql(
        "|".join(sorted(DICTIONARY, key=len, reverse=True)), "lower(value)"
    ),
    "issued_prefix": _match_flag_sql("value", _PROVIDER_KEY_PREFIX),
    "named_credential": _match_flag_sql(
        "before", rf"(?i)({_CREDENTIAL_WORDS})\W{{0,5}}(is )?\z"
    ),
    "named_harmless": _match_flag_sql(
        "before", rf"(?i)(?<![a-z])({_BENIGN_WORDS})\W{{0,5}}\z"
    ),
    "assigned": _match_flag_sql("before", r"""[=:] ?["']?\z"""),
    "in_url": _match_flag_sql("concat(before, left(after, 1))", r"://[^\s/]+:@\z"),
    "called_example": _match_flag_sql(
        "concat(before, ' ', after)", rf"(?i)(?<![.@\w])({_EXAMPLE_WORDS})\b(?!\.\w)"
    ),
    "settings_path": _match_flag_sql(
        "path", r"(?i)\.env|config|settings|secret|credential|deploy"
    ),
    "example_path": _match_flag_sql(
        "path", r"(?i)test|example|sample|docs?/|readme|\.lock|\.sum"
    ),
}
_FEATURE_ARRAY = (
    f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
)


def _left_context_sql(expr: str) -> str:
    return rf"right(regexp_replace({expr}, '[ \t]+', ' '), {_CONTEXT_CHARS})"


def with_features(findings: DataFrame) -> DataFrame:
    """Add a ``features`` vector built from ``value``, ``before``, ``after`` and ``path``, treating nulls as empty."""
    filled_df = findings.fillna("", ["value", "before", "after", "path"])
    context_df = filled_df.withColumns(
        {
            "before": F.expr(_left_context_sql("before")),
            "after": F.expr(f"left(after, {_CONTEXT_CHARS})"),
        }
    )
    return context_df.withColumn("features", array_to_vector(F.expr(_FEATURE_ARRAY)))


def fit_forest_model(
    findings: DataFrame, trees: int = 20, depth: int = 10, seed: int = 0
) -> RandomForestRegressionModel:
    """Train a random forest on all findings with an ``is_secret`` label, skipping unlabelled rows.

    Each leaf predicts the fraction of its training rows that are true secrets.
    """
    labelled_df = with_features(findings.where("is_secret IS NOT NULL")).selectExpr(
        "features", "double(is_secret) AS label"
    )
    regressor = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
    )
    with cached(labelled_df) as train_df:
        if not train_df.count():
            raise EmptyStageError("there are no labelled findings to learn from")
        return regressor.fit(train_df)


def fit_secret_forest(findings: DataFrame, **hyperparams: int) -> list[Tree]:
    """Train a forest with :func:`fit_forest_model` and return its trees in a JSON-serializable form."""
    return read_trees(fit_forest_model(findings, **hyperparams))


def scan_secrets(
    docs: DataFrame,
    forest: list[Tree],
    min_score: float = 0.5,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Replace the secrets in ``text`` with ``REDACTED`` and add ``findings`` and ``n_secrets`` columns.

    ``findings`` lists every candidate in the full text with its zero-based ``start`` and ``length`` in code points, the
    model ``score``, and ``is_secret``, which is true if the score is at least ``min_score``. It never includes the
    value itself. Texts and values may be of any length.

    Null text stays null and, like empty text, has no findings. A null path is treated as empty. Rows are scanned
    independently, so duplicate rows get identical results and empty input returns no rows. Existing columns that
    collide with an output column are overwritten.
    """
    path_col = coalesce(text_column(path), lit("")) if path else lit("")
    tree_sum_sql = " + ".join(
        _tree_sql(tree, [f"features[{n}]" for n in range(len(FEATURES))])
        for tree in forest
    )
    score_sql = sql_let("features", _FEATURE_ARRAY, f"({tree_sum_sql}) / {len(forest)}")
    score_sql = sql_let(
        "before",
        _left_context_sql(
            "concat_ws('', get(gaps, n - 1), get(candidates, n - 1), gaps[n])"
        ),
        score_sql,
    )
    score_sql = sql_let("after", f"left(gaps[n + 1], {_CONTEXT_CHARS})", score_sql)
    is_secret_sql = f"get(scores, n) >= {min_score}D"
    finding_sql = f"ends[n] - length(value) AS start, length(value) AS length, scores[n] AS score, {is_secret_sql} AS is_secret"
    parts_sql = f"transform(gaps, (gap, n) -> concat_ws('', gap, IF({is_secret_sql}, '{REDACTED}', get(candidates, n))))"
    values_sql = f"transform(matches, one -> regexp_replace(one, {_VALUE_PREFIX}, ''))"
    prefix_sql = f"regexp_extract(one, {_VALUE_PREFIX}, 0)"
    gaps_sql = f"zip_with(split(text, {_CANDIDATE_PATTERN}), matches, (gap, one) -> concat_ws('', gap, {prefix_sql}))"
    scanned_df = (
        stash_columns(docs, text=text_column(text), path=path_col)
        .selectExpr(
            "*",
            evaluate_once_sql(
                matches=f"regexp_extract_all(coalesce(text, ''), {_CANDIDATE_PATTERN}, 0)"
            ),
        )
        .selectExpr(
            "*",
            evaluate_once_sql(
                candidates=values_sql, gaps=f"IF(size(matches) > 0, {gaps_sql}, NULL)"
            ),
        )
        .selectExpr(
            "*",
            evaluate_once_sql(
                scores=f"transform(candidates, (value, n) -> {score_sql})",
                ends=_prefix_sums_sql(
                    "transform(candidates, (value, n) -> length(gaps[n]) + length(value))"
                ),
            ),
        )
        .selectExpr(
            "* EXCEPT (text)",
            f"coalesce(array_join({parts_sql}, ''), text) AS text",
            f"transform(candidates, (value, n) -> struct({finding_sql})) AS findings",
            f"bigint(size(filter(scores, score -> score >= {min_score}D))) AS n_secrets",
        )
    )
    return restore_columns(scanned_df, docs, "text", "findings", "n_secrets")


def _tree_sql(tree: Tree, features: list[str]) -> str:
    """Compile a decision tree to a SQL expression, given one expression per feature."""
    if not isinstance(tree, list):
        return f"{tree!r}D"
    feature_idx, threshold, left, right = tree
    return f"IF({features[feature_idx]} <= {threshold!r}D, {_tree_sql(left, features)}, {_tree_sql(right, features)})"


def _prefix_sums_sql(array_sql: str) -> str:
    """Build SQL for prefix sums using stride doubling, since appending to an array would copy it once per element."""
    strides_sql = (
        "transform(sequence(0, int(log2(size(numbers) + 1))), bit -> shiftleft(1, bit))"
    )
    step_sql = "transform(sums, (sum, at) -> sum + coalesce(get(sums, at - stride), 0))"
    return sql_let(
        "numbers",
        array_sql,
        f"aggregate({strides_sql}, numbers, (sums, stride) -> {step_sql})",
    )
