"""Unoptimized DuckDB SQL reference implementations of selected corpus queries, run against a `documents` view."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
with folded as (select doc_id, {_LOWERCASE_TEXT_SQL} as text from documents)
select
    doc_id,
    max(doc_id) over equal_texts as keep_id,
    count(*) over equal_texts as group_size,
    doc_id = max(doc_id) over equal_texts as kept,
    sha256(text) as text_sha256
from folded
window equal_texts as (partition by text)
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
with split as (
    select doc_id, source, count(*) over (partition by source) as pages, string_split(text, chr(10)) as lines
    from documents
),
numbered as (select doc_id, source, pages, unnest(lines) as line, generate_subscripts(lines, 1) as place from split),
trimmed as (select *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) as content from numbered),
counted as (select *, count(distinct doc_id) over (partition by source, content) as holders from trimmed),
judged as (select *, content <> '' and holders >= 3 and 100 * holders > pages as is_boilerplate from counted)
select
    documents.doc_id,
    documents.source,
    case when count(place) > 0 then
        coalesce(string_agg(line, chr(10) order by place) filter (where not is_boilerplate), '')
    end as text,
    count(*) filter (where is_boilerplate) as n_dropped_lines
from documents left join judged on documents.doc_id = judged.doc_id
group by documents.doc_id, documents.source
"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
with recursive
worded as (select doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') as words from documents),
placed as (select doc_id, len(words) as n, unnest(words) as word, generate_subscripts(words, 1) as place from worded),
shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word) over in_text, lead(word, 2) over in_text) as shingle
    from placed
    window in_text as (partition by doc_id order by place)
    qualify place <= greatest(n - 2, 1)
),
sizes as (select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id),
shared as (
    select one.doc_id, other.doc_id as partner, count(*) as in_common
    from shingles as one join shingles as other on one.shingle = other.shingle and one.doc_id <> other.doc_id
    group by all
),
links as (
    select shared.doc_id, partner
    from shared join sizes as one on one.doc_id = shared.doc_id join sizes as other on other.doc_id = partner
    where 100 * in_common >= 90 * (one.n_shingles + other.n_shingles - in_common)
),
reachable as (
    select doc_id, doc_id as reached from documents
    union
    select reachable.doc_id, partner from reachable join links on links.doc_id = reached
)
select
    doc_id,
    n_shingles,
    (select min(reached) from reachable where reachable.doc_id = sizes.doc_id) as component_id,
    (select count(*) from links where links.doc_id = sizes.doc_id) as n_links
from sizes
"""
