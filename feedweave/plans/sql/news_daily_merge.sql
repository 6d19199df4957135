-- Distinct articles per Jalali snapshot day.
select distinct substr(snapshot, 1, 10) as day, try_cast(substr(snapshot, 1, 4) as integer) as year,
       try_cast(substr(snapshot, 6, 2) as integer) as month, try_cast(substr(snapshot, 9, 2) as integer) as dom,
       code, title, text, category, summary, writer, time, tags, link
from article_rows
