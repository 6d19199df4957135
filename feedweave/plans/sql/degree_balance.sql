-- Nodes with equal and unequal in- and out-degree.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
), outd as (select src as node, count(*) as out_degree from e group by src),
ind as (select dst as node, count(*) as in_degree from e group by dst),
tot as (select i.node, i.in_degree, o.out_degree, i.in_degree + o.out_degree as degree from ind i join outd o on i.node = o.node)
select count(*) filter (where in_degree = out_degree) as balanced,
       count(*) filter (where in_degree <> out_degree) as unbalanced from tot
