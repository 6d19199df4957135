-- Sorted out-neighbours per source, duplicates kept.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
)
select src as node, list_sort(list(dst)) as neighbours from e group by src
