"""Synthetic labelled training data for teams that do not yet have reviewed findings of their own.

Every value is generated from a hash of the row ID and resembles either a credential or a common scanner false
positive. Add reviewed findings with ``unionByName`` as they become available.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.columns import sql_string_literal
from hazecast.llm.secret_scan import DICTIONARY


def _choose_expression(expressions: Sequence[str], salt: str) -> str:
    return f"elt(int(pmod(xxhash64(id, '{salt}'), {len(expressions)})) + 1, {', '.join(expressions)})"


def _choose_literal(texts: Sequence[str], salt: str) -> str:
    return _choose_expression([sql_string_literal(text) for text in texts], salt)


def _random_prefix_sql(source: str, min_length: int, max_length: int) -> str:
    return f"left({source}, {min_length} + int(pmod(xxhash64(id, 'size'), {max_length - min_length + 1})))"


# Per-row pseudorandom columns used to build the values below.
_RANDOM_SOURCE_COLUMNS = {
    "hex": "sha2(string(id), 512)",
    "base64": "regexp_replace(base64(unhex(sha2(concat('b', id), 512))), '[^A-Za-z0-9+/]', '')",
    "mixed": "regexp_replace(base64, '[+/]', '')",
    "letters": "lower(regexp_replace(mixed, '[0-9]', ''))",
    "digits": "regexp_replace(hex, '[a-f]', '')",
    "words": f"array({', '.join(_choose_literal(DICTIONARY, f'word{n}') for n in range(4))})",
}

_PROVIDER_KEYS = (
    "concat('AKIA', upper(left(mixed, 16)))",
    "concat('ASIA', upper(left(letters, 16)))",
    "concat('ghp_', left(mixed, 36))",
    "concat('glpat-', left(mixed, 20))",
    "concat('xoxb-', left(digits, 12), '-', left(mixed, 24))",
    "concat('sk_live_', left(mixed, 24))",
    "concat('AIza', left(mixed, 35))",
    "concat('eyJ', left(mixed, 33), '.eyJ', reverse(mixed), '.', right(mixed, 43))",
    r"concat('-----BEGIN PRIVATE KEY-----\n', repeat(base64, 12), '\n-----END PRIVATE KEY-----')",
    r"concat('-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n', repeat(concat(left(base64, 64), '\n'), 1 + int(id % 30)))",
)
_RANDOM_CODES = (
    _random_prefix_sql("hex", 12, 24),
    _random_prefix_sql("hex", 24, 64),
    _random_prefix_sql("mixed", 16, 48),
    _random_prefix_sql("base64", 24, 64),
    "regexp_replace(hex, '(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5')",
)
_PASSWORDS = (
    _random_prefix_sql("mixed", 8, 16),
    f"concat(initcap({_random_prefix_sql('letters', 5, 9)}), left(digits, 3), '!')",
    f"concat({_random_prefix_sql('letters', 6, 10)}, left(digits, 2))",
    f"concat(left(mixed, 5), {_choose_literal('&;,(<# ', 'sign')}, {_random_prefix_sql('reverse(mixed)', 3, 12)})",
)
_PLACEHOLDERS = (
    "concat('your_', words[0], '_key_here')",
    "upper(array_join(words, '_'))",
    "concat(words[0], '.', words[1], '_', words[2])",
    "concat(words[0], initcap(words[1]), initcap(words[2]), initcap(words[3]))",
    _choose_literal(
        (
            "changeme",
            "required",
            "password",
            "placeholder",
            "REDACTED",
            "string",
            "disabled",
        ),
        "word",
    ),
    _random_prefix_sql(f"repeat({_choose_literal('xX*0', 'mask')}, 40)", 8, 40),
    f"concat({_choose_literal(('AKIA', 'ghp_', 'sk_live_'), 'prefix')}, repeat('X', 16))",
)
_BENIGN_VALUES = (
    _random_prefix_sql("digits", 6, 20),
    "left(digits, 16)",
    _random_prefix_sql("letters", 6, 14),
    f"initcap({_random_prefix_sql('letters', 6, 14)})",
    "concat_ws('/', 'com', words[0], left(digits, 4), array_join(words, '-'))",
    "concat(left(letters, 6), '.', left(digits, 2), '@', words[0], '.com')",
    "concat_ws('-', left(digits, 4), substring(digits, 5, 2), right(digits, 2))",
)

# Context templates; the section sign is the placeholder for the value.
_CREDENTIAL_TEMPLATES = (
    "password=§",
    "password: §",
    'password = "§"',
    "DB_PASSWORD=§",
    "pwd=§;",
    'token = "§"',
    "token=§",
    '"api_key": "§",',
    "api_key=§",
    "SECRET_KEY = '§'",
    "client_secret: §",
    "Authorization: Bearer §",
    "postgres://app:§@db.example.com",
    "the token is §",
)
_BENIGN_TEMPLATES = (
    "commit §",
    "sha256: §",
    "md5=§",
    'checksum = "§"',
    '"id": "§",',
    "request_id=§",
    'ETag: "§"',
    "order number §",
    "uuid: §",
    "name=§",
    'class="§"',
    "Note: §",
)
_PROSE_TEMPLATES = ("§", "§.", "(§)")
_EXAMPLE_TEMPLATES = ("dummy token=§", 'fake password = "§"', "example api_key: §")

_EXAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/test_login.py",
    "examples/client.js",
)
_PATHS = (
    "",
    "web",
    "src/app.py",
    "notes.txt",
    ".env",
    "config/settings.yml",
    "deploy/run.sh",
    *_EXAMPLE_PATHS,
)

# Each scenario is (value expressions, context templates, file paths, is_secret label).
_SCENARIOS = (
    (_PROVIDER_KEYS, _PROSE_TEMPLATES, _PATHS, True),
    (_PROVIDER_KEYS, _CREDENTIAL_TEMPLATES + _BENIGN_TEMPLATES, _PATHS, True),
    (_RANDOM_CODES, _CREDENTIAL_TEMPLATES, _PATHS, True),
    (_RANDOM_CODES + _PASSWORDS, _CREDENTIAL_TEMPLATES, _PATHS, True),
    (_RANDOM_CODES, _BENIGN_TEMPLATES + _PROSE_TEMPLATES, _PATHS, False),
    (_RANDOM_CODES + _PASSWORDS, _EXAMPLE_TEMPLATES, _EXAMPLE_PATHS, False),
    (_PLACEHOLDERS, _CREDENTIAL_TEMPLATES, _PATHS, False),
    (_PLACEHOLDERS + _BENIGN_VALUES, _BENIGN_TEMPLATES, _PATHS, False),
    (_PLACEHOLDERS + _BENIGN_VALUES, _PROSE_TEMPLATES, _PATHS, False),
)


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 4500, first_id: int = 0
) -> DataFrame:
    """Generate labelled findings for ``fit_secret_forest``. The output is deterministic for a given ID range."""

    def select_by_scenario(choices: list[str]) -> str:
        return f"elt(int(id % {len(_SCENARIOS)}) + 1, {', '.join(choices)})"

    source_df = spark.range(first_id, first_id + num_rows, numPartitions=4)
    for name, expression in _RANDOM_SOURCE_COLUMNS.items():
        source_df = source_df.selectExpr("*", f"{expression} AS {name}")
    values, templates, paths, labels = zip(*_SCENARIOS)
    return source_df.selectExpr(
        f"{select_by_scenario([_choose_expression(choices, 'value') for choices in values])} AS value",
        f"split({select_by_scenario([_choose_literal(choices, 'setting') for choices in templates])}, '§') AS around",
        f"{select_by_scenario([_choose_literal(choices, 'path') for choices in paths])} AS path",
        f"array{labels}[id % {len(_SCENARIOS)}] AS is_secret",
        "letters",
    ).selectExpr(
        "value",
        "concat(right(letters, 7), ' ', around[0]) AS before",
        "concat(around[1], ' ', right(letters, 5)) AS after",
        "path",
        "is_secret",
    )
