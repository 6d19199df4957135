-- Edge rows of the link list: both ids present, neither a comment.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
)
select src, dst from e
