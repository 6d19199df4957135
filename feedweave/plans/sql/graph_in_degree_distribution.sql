-- Nodes per in-degree, those without incoming edges included.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
), d as (
  select node, sum(n) as in_degree from (select dst as node, 1 as n from e union all select src, 0 from e) group by node
)
select in_degree::bigint as in_degree, count(*) as n_nodes from d group by in_degree
