-- Nodes reachable from node 0 along edge direction.
with recursive e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
),
r(node) as (
  select distinct src from e where src = '0'
  union select distinct dst from e where dst = '0'
  union select e.dst from r join e on e.src = r.node
)
select node from r
