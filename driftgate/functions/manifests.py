"""Parse table names and release suffixes from a log entry's manifest.

A manifest is JSON, except that strings may be single-quoted and the top-level list may use
parentheses. It is parsed with Spark's JSON parser, which needs two workarounds:

* With a string schema, the number 7 and the string "7" are indistinguishable. Every string is
  therefore prefixed with '#' before parsing, since no other JSON value can start with it.
* Trailing content after a complete value is ignored. The manifest is therefore parsed as the first
  element of an array whose second element must hold the unprefixed sentinel "end".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, call_function, concat, expr

from driftgate.functions.text import quote_name, quote_text

_PARENTHESIZED_LIST_PATTERN = quote_text(r"(?s)^\((.*[^\s,])\s*+,?\s*+\)\z")
_QUOTED_STRING_PATTERN = quote_text(
    r"""(?s)(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""
)
_JSON_OPTIONS = "map('allowSingleQuotes', 'true', 'allowNonNumericNumbers', 'false')"
_QUOTES = ", ".join(map(quote_text, "\"'"))


def _normalize_list_sql(text: str) -> str:
    """Return SQL that converts a parenthesized list to an array and prefixes strings with '#'."""
    bracketed = rf"regexp_replace(btrim({text}, ' \t\n\r'), {_PARENTHESIZED_LIST_PATTERN}, '[$1]')"
    return f"regexp_replace({bracketed}, {_QUOTED_STRING_PATTERN}, '$1$3#$2$4')"


def _parse_names_sql(text: str) -> str:
    def from_json_sql(element_type: str, sentinel: str) -> str:
        return f"from_json(concat('[', marked, ',{sentinel}]'), 'array<{element_type}>', {_JSON_OPTIONS})"

    pairs = f"""transform(array({_normalize_list_sql(text)}), marked -> CASE
        WHEN startswith(marked, '{{')
            THEN transform({from_json_sql("map<string,string>", '{"":"end"}')}, item -> map_values(item))
        WHEN startswith(marked, '[') THEN {from_json_sql("array<string>", '["end"]')}
        WHEN left(marked, 1) IN ({_QUOTES})
            THEN transform({from_json_sql("string", '"end"')}, item -> array(item))
        END)"""
    members = f"get(filter({pairs}, pair -> get(get(pair, 1), 0) = 'end'), 0)[0]"
    leaves = f"""flatten(transform({members}, member -> if(startswith(member, '{{'),
        map_values(from_json(member, 'map<string,string>', {_JSON_OPTIONS})), array(member))))"""
    strings = f"filter({leaves}, leaf -> startswith(leaf, '#'))"
    return f"coalesce(transform({strings}, leaf -> substr(leaf, 2)), array())"


def _suffix_sql(name: str) -> str:
    suffix_exists = f"contains({name}, '_') AND NOT endswith({name}, '_')"
    return f"if({suffix_exists}, substring_index({name}, '_', -1), NULL)"


def _apply_sql_lambda(lambda_sql: str, value: Column | str) -> Column:
    """Apply a SQL lambda to ``value``, evaluating it once even if it is referenced repeatedly."""
    return call_function("transform", array(value), expr(lambda_sql))[0]


def parse_table_info(manifest: Column | str) -> Column:
    """Return a manifest's table names in document order, or an empty array if null or malformed.

    Names come from a top-level string, the string values of a list or object, and the string
    values of objects nested one level down. Other values and deeper nesting are ignored.
    """
    return _apply_sql_lambda(f"manifest -> {_parse_names_sql('manifest')}", manifest)


def table_suffix(name: Column | str) -> Column:
    """Return the text after the last underscore, or null if there is none."""
    if isinstance(name, str):
        return expr(_suffix_sql(quote_name(name)))
    return _apply_sql_lambda(f"name -> {_suffix_sql('name')}", name)


def first_suffix(manifest: Column | str, names: Column | str | None = None) -> Column:
    """Return the first release suffix in the table names, falling back to the raw manifest text.

    Pass ``names`` if the manifest has already been parsed.
    """
    names = parse_table_info(manifest) if names is None else names
    suffixes = f"transform(candidates, name -> {_suffix_sql('name')})"
    first_non_null = (
        f"candidates -> get(filter({suffixes}, found -> found IS NOT NULL), 0)"
    )
    return _apply_sql_lambda(first_non_null, concat(names, array(manifest)))


def has_suffix(manifest: Column | str) -> Column:
    """Return whether ``first_suffix`` finds a suffix, parsing only if the raw text has none."""
    text_has_suffix = f"{_suffix_sql('manifest')} IS NOT NULL"
    any_name_has_suffix = f"exists({_parse_names_sql('manifest')}, name -> {_suffix_sql('name')} IS NOT NULL)"
    return _apply_sql_lambda(
        f"manifest -> {text_has_suffix} OR {any_name_has_suffix}", manifest
    )


def join_table_names(names: Column | str) -> Column:
    """Join parsed table names with commas."""
    return array_join(names, ",")
