-- Directed two-step paths with distinct ends.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
)
select a.src as u, a.dst as v, b.dst as w from e a join e b on a.dst = b.src where a.src <> b.dst
