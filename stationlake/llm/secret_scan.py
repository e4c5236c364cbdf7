"""Secret scanning that links related credential components, using only native Spark expressions.

A credential is a secret, usually with an identifier and an endpoint. Some components can be
detected by format alone. Others, such as a user name, a host or a short password, are ambiguous on
their own, and are reported only if an interval join finds a complementary component nearby.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stationlake.llm.columns import (
    document_key,
    let,
    null_to_empty,
    with_lookup_columns,
)
from stationlake.sources.workspace import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex rule that detects one kind of credential component.

    Matches of ``pattern`` are leftmost and do not overlap. Those whose group ``value_group`` has
    fewer than ``min_chars`` or more than ``max_chars`` characters are then dropped.
    """

    name: str
    role: str
    pattern: str
    weak: bool = False
    value_group: int = 0
    min_chars: int = 1
    max_chars: int = 2**31 - 1


def _assignment_pattern(
    key_pattern: str, value_pattern: str = "[A-Za-z0-9+/_.=-]+"
) -> str:
    return rf"""(?i)({key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


_SECRET_ASSIGNMENT = _assignment_pattern("password|passwd|secret|token|api_?key")
_ACCOUNT_NAMES = "user(?:_?name)?|login|(?:client|account|app|key)_?id"
_BASE64 = "[A-Za-z0-9+/]"
_MIXED_CHARSET_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?{charset})" for charset in ("[a-z]", "[A-Z]", "[0-9]")
)
_HOST = "[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_SCHEMES = "https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|rediss?|amqps?"
# Characters allowed in the userinfo of scheme://user:password@host, without and with the colon.
_URL_USER = "[A-Za-z0-9._~%!$&*+;=-]"
_URL_LOGIN = "[A-Za-z0-9._~%!$&*+;=:-]"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IPV4_ADDRESS = (
    rf"(?=[0-9])(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])(?::[0-9]{{1,5}})?"
)

# Default detection rules. Spans with the same start offset are returned in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign", SECRET, _SECRET_ASSIGNMENT, value_group=2, min_chars=12
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}"),
    CredentialPattern(
        "short",
        SECRET,
        _SECRET_ASSIGNMENT,
        True,
        value_group=2,
        min_chars=4,
        max_chars=11,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        f"(?<!{_BASE64})(?={_BASE64}{{24}}){_MIXED_CHARSET_LOOKAHEAD}{_BASE64}+=*",
        True,
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        _assignment_pattern(_ACCOUNT_NAMES, "[A-Za-z0-9_.@-]+"),
        True,
    ),
    CredentialPattern(
        "host", ENDPOINT, _assignment_pattern("host(?:name)?|server", _HOST), True
    ),
    CredentialPattern(
        "url", ENDPOINT, f"(?:{_SCHEMES})://(?!{_URL_LOGIN}*+@){_HOST}", True
    ),
    CredentialPattern(
        "login", IDENTIFIER, f"(?<=://){_URL_USER}++(?={_URL_LOGIN}*+@)", True
    ),
    CredentialPattern(
        "inline",
        SECRET,
        f"(?<=:)(?<=://{_URL_USER}{{0,128}}:){_URL_LOGIN}++(?=@)",
        True,
    ),
    CredentialPattern(
        "site", ENDPOINT, f"(?<=@)(?<=://{_URL_LOGIN}{{1,512}}@){_HOST}", True
    ),
    CredentialPattern("address", ENDPOINT, _IPV4_ADDRESS, True),
)

PARAGRAPH_BREAK = r"\n[\x20\t\r]*\n"


def find_secrets(
    docs: DataFrame,
    kinds: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
    scope_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Add ``spans``: the credential components in ``text``, sorted by start, then ``kinds`` order.

    A span has ``start`` and ``end`` (zero-based code point offsets of the whole match, end
    exclusive), ``kind``, ``role``, ``weak`` and ``partner``, the start of its nearest complementary
    component or null. A secret complements a non-overlapping identifier or endpoint if at most
    ``reach`` characters and no ``scope_break`` separate them. Weak matches without a partner are
    dropped. A connection string such as ``scheme://user:password@host`` contains all three roles.

    Null and empty texts have no spans. Duplicate rows and rows with a null id get their own spans.
    """
    candidates = materialize(
        _find_candidates(docs, kinds, scope_break), "credential-parts"
    )
    paired = candidates.join(
        _pair_nearest_candidates(candidates, reach), ["key", "number", "start"], "left"
    )
    span = struct("start", "end", "kind", "role", "weak", "partner").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "number", span)))
    spans_by_doc = (
        paired.filter(~col("weak") | col("partner").isNotNull())
        .groupBy("key")
        .agg(sorted_spans["span"].alias("spans"))
    )
    scanned = with_lookup_columns(
        docs, document_key(), materialize(spans_by_doc, "secret-spans")
    )
    return scanned.withColumn("spans", coalesce("spans", array()))


def _find_candidates(
    docs: DataFrame, kinds: Sequence[CredentialPattern], scope_break: str
) -> DataFrame:
    """Return one row per candidate match, with its document ``key``, ``scope``, kind and offsets."""
    all_kinds = [*kinds, CredentialPattern("break", "break", scope_break)]
    match_array = concat(
        *(_find_matches(col("text"), kind, i) for i, kind in enumerate(all_kinds))
    )
    matches = (
        docs.select(document_key().alias("key"), null_to_empty("text").alias("text"))
        .select("key", inline(match_array))
        .distinct()
    )
    # Spark does not report match offsets, so derive them from a running sum of match and gap lengths.
    match_window = Window.partitionBy("key", "number").orderBy("ordinal")
    is_break = col("number") == len(kinds)

    def lookup_kind_field(field: str) -> Column:
        return lit([getattr(kind, field) for kind in all_kinds])[col("number")]

    return (
        matches.repartition("key")
        .withColumn("end", F.sum(col("gap") + col("size")).over(match_window))
        .withColumn("start", col("end") - col("size"))
        .withColumn(
            "scope", count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
        )
        .filter(col("passes") & ~is_break)
        .select("key", "scope", "number", "start", "end")
        .withColumns(
            {"kind": lookup_kind_field("name"), "role": lookup_kind_field("role")}
        )
        .withColumn("weak", lookup_kind_field("weak"))
    )


def _find_matches(text: Column, kind: CredentialPattern, kind_index: int) -> Column:
    """Return a struct per match with its length, the preceding gap and the length check result."""

    def build_match_struct(match: Column, ordinal: Column, gaps: Column) -> Column:
        group = kind.value_group
        value = regexp_extract(match, kind.pattern, group) if group else match
        return struct(
            lit(kind_index).alias("number"),
            ordinal.alias("ordinal"),
            length(gaps[ordinal]).alias("gap"),
            length(match).alias("size"),
            length(value).between(kind.min_chars, kind.max_chars).alias("passes"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = when(array_size(matches) > 0, split(text, kind.pattern, -1))
        return let(
            gaps,
            lambda bound_gaps: transform(
                matches, lambda m, i: build_match_struct(m, i, bound_gaps)
            ),
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_match_array)


def _pair_nearest_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the nearest complementary candidate for each candidate that has one.

    The interval join uses buckets of about ``reach`` characters. Matches of one kind do not overlap,
    so the number of candidates per bucket is bounded regardless of how many the document has.
    """

    def explode_buckets(margin: int) -> DataFrame:
        bounds = (col("start") - margin, col("end") + margin)
        buckets = sequence(*(floor(offset / (reach + 1)) for offset in bounds))
        return candidates.withColumn("stretch", explode(buckets))

    probes = explode_buckets(reach).withColumn("secret", col("role") != SECRET)
    partners = explode_buckets(0).select(
        "key",
        "scope",
        "stretch",
        (col("role") == SECRET).alias("secret"),
        struct("start", "end").alias("other"),
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    return (
        probes.join(partners, ["key", "scope", "stretch", "secret"])
        .filter(gap.between(0, reach))
        .groupBy("key", "number", "start")
        .agg(F.min(struct(gap, "other.start"))["start"].alias("partner"))
    )
