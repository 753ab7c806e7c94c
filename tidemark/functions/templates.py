"""Connection commands rendered from connector templates.

Templates name values as ``{{ name }}``. Rendering is plain substitution: the
connector's config entries, then the connection's table name as ``path``; a
name with no value renders empty and one trailing newline is dropped. Nothing
is escaped and the text is never executed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_template(template: Column, config: Column, path: Column) -> Column:
    entries = F.map_entries(F.coalesce(config, F.create_map().cast("map<string,string>")))
    with_config = F.aggregate(
        entries, template,
        lambda acc, e: F.replace(acc, F.concat(F.lit("{{ "), e["key"], F.lit(" }}")),
                                 F.coalesce(e["value"], F.lit(""))))
    # The path is placed last so text inside it is never taken for a placeholder.
    marker = F.lit("\u0000path\u0000")
    marked = F.replace(with_config, F.lit("{{ path }}"), marker)
    cleared = F.regexp_replace(marked, r"\{\{\s*[A-Za-z_][A-Za-z0-9_]*\s*\}\}", "")
    filled = F.replace(cleared, marker, F.coalesce(path, F.lit("")))
    return F.regexp_replace(filled, r"\n$", "")
