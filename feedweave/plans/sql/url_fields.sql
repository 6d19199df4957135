-- Title words from article URLs and codes from short links.
select 'page' as kind, cast(page_id as varchar) as source_id,
       replace(string_split(url, '/')[-1], '-', ' ') as value
from crawl_pages where contains(url, '/news/')
union all
select 'link', link, string_split(link, '/')[-1] from (select distinct link from article_rows)
