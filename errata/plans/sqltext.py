"""SQL fragments shared by the DuckDB statements that restate the jobs' results.

The jobs themselves are DataFrame plans; these fragments only let the
SQL beside each job state the same white-space rules.
"""

from errata.functions.text import WHITESPACE, WHITESPACE_CLASS

#: The white-space set as a DuckDB string expression.
WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
#: White-space runs as an RE2 pattern literal.
WS_RUN_SQL = "'" + WHITESPACE_CLASS + "+'"


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WS_SQL})"


def blank_sql(expr: str) -> str:
    return f"(coalesce({strip_sql(expr)}, '') = '')"


def squeeze_sql(expr: str) -> str:
    return f"regexp_replace({strip_sql(expr)}, {WS_RUN_SQL}, ' ', 'g')"


#: Common table expressions of the training-set build from the stored log:
#: deduplicated calls, resolved requests, the split, first-pass injections,
#: the repair pass, the assembled dataset, the block list and both sides of it.
BUILD_CTES = f"""
calls AS (SELECT DISTINCT * FROM model_calls),
ok_pick AS (
  SELECT rid, task, pass, reply,
         row_number() OVER (PARTITION BY rid, task, pass
                            ORDER BY requested_at DESC, call_id DESC) AS rn
  FROM calls WHERE status = 'ok'),
requests AS (
  SELECT c.rid, c.task, c.pass,
         CASE WHEN bool_or(c.status = 'ok') THEN 'ok'
              WHEN bool_or(c.status = 'bad_request') THEN 'bad_request'
              WHEN count(*) >= 6 THEN 'exhausted' ELSE 'unfinished' END AS outcome,
         count(*) AS attempts,
         max(c.requested_at) AS last_at
  FROM calls c GROUP BY c.rid, c.task, c.pass),
resolved AS (
  SELECT r.*, o.reply FROM requests r
  LEFT JOIN ok_pick o ON o.rn = 1 AND o.task = r.task AND o.pass = r.pass
       AND o.rid IS NOT DISTINCT FROM r.rid),
to_inject AS (
  SELECT rid, src_en, mt_de, target_err FROM segments
  WHERE target_err IS NOT NULL AND target_err <> 'NOT'),
clean AS (
  SELECT rid, src_en, mt_de, target_err FROM segments
  WHERE target_err IS NULL OR target_err = 'NOT'),
inject_reply AS (
  SELECT rid, reply FROM resolved WHERE task = 'inject' AND pass = 1 AND rid IS NOT NULL),
injected AS (
  SELECT t.rid, t.src_en, t.mt_de, t.target_err,
         coalesce({strip_sql('r.reply')}, '') AS mt_de_injected
  FROM to_inject t LEFT JOIN inject_reply r ON r.rid = t.rid),
retry_reply AS (
  SELECT rid, reply, outcome FROM resolved
  WHERE task = 'reinject' AND pass = 2 AND rid IS NOT NULL),
repaired AS (
  SELECT i.rid, i.src_en, i.mt_de, i.target_err,
         CASE WHEN {blank_sql('i.mt_de_injected')}
              THEN coalesce({strip_sql('r.reply')}, '') ELSE i.mt_de_injected END
           AS mt_de_injected,
         CASE WHEN {blank_sql('i.mt_de_injected')} THEN r.outcome END AS retry_status,
         {blank_sql('i.mt_de_injected')} AS was_blank
  FROM injected i LEFT JOIN retry_reply r ON r.rid = i.rid),
final AS (
  SELECT rid, src_en, mt_de_injected AS mt_de, target_err FROM repaired
  UNION ALL
  SELECT rid, src_en, mt_de, target_err FROM clean),
ids AS (
  SELECT DISTINCT {strip_sql('line')} AS rid FROM heldout_ids
  WHERE {strip_sql('line')} <> ''),
train AS (
  SELECT f.* FROM final f WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.rid = f.rid)),
heldout AS (
  SELECT f.* FROM final f WHERE EXISTS (SELECT 1 FROM ids WHERE ids.rid = f.rid))
"""


def with_build(select: str, extra_ctes: str = "") -> str:
    """A full query: the build CTEs, then ``extra_ctes`` if any, then ``select``."""
    ctes = BUILD_CTES.strip() + (",\n" + extra_ctes.strip() if extra_ctes else "")
    return "WITH " + ctes + "\n" + select.strip()


def rating_parts_sql(reply: str) -> str:
    """DuckDB expression for the stripped parts of a judge reply."""
    s = strip_sql(reply)
    return (f"list_transform(CASE WHEN {s} = '' THEN []::VARCHAR[] "
            f"WHEN contains({s}, chr(9)) THEN string_split({s}, chr(9)) "
            f"WHEN contains({s}, ',') THEN string_split({s}, ',') "
            f"ELSE regexp_split_to_array({s}, {WS_RUN_SQL}) END, lambda x: {strip_sql('x')})")


def ratings_valid_sql(parts: str) -> str:
    return (f"(len({parts}) = 5 AND "
            f"len(list_filter({parts}, lambda x: NOT regexp_full_match(x, '[+]?0*[1-5]'))) = 0)")


def ratings_select_sql(parts: str, names) -> str:
    """Five rating columns from a parts list, all null unless the parts are valid."""
    return ", ".join(
        f"CASE WHEN coalesce({ratings_valid_sql(parts)}, false) "
        f"THEN CAST({parts}[{i + 1}] AS INTEGER) END AS {n}" for i, n in enumerate(names))
