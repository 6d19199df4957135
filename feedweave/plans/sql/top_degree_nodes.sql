-- Ten highest out-, in- and total degrees, ties by node.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
), outd as (select src as node, count(*) as out_degree from e group by src),
ind as (select dst as node, count(*) as in_degree from e group by dst),
tot as (select i.node, i.in_degree, o.out_degree, i.in_degree + o.out_degree as degree from ind i join outd o on i.node = o.node),
allk as (
  select 'out' as "by", node, out_degree as degree from outd
  union all select 'in', node, in_degree from ind
  union all select 'total', node, degree from tot
),
ranked as (select "by", cast(row_number() over (partition by "by" order by degree desc, node) as integer) as rank, node, degree from allk)
select "by", rank, node, degree from ranked where rank <= 10
