-- Distinct sources and targets.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
)
select src as node from e union select dst from e
