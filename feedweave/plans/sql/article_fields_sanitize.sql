-- Commas deleted, line breaks turned into spaces.
select snapshot, replace(replace(replace(code, ',', ''), chr(10), ' '), chr(13), ' ') as code, replace(replace(replace(title, ',', ''), chr(10), ' '), chr(13), ' ') as title, replace(replace(replace(text, ',', ''), chr(10), ' '), chr(13), ' ') as text, replace(replace(replace(category, ',', ''), chr(10), ' '), chr(13), ' ') as category, replace(replace(replace(summary, ',', ''), chr(10), ' '), chr(13), ' ') as summary, replace(replace(replace(writer, ',', ''), chr(10), ' '), chr(13), ' ') as writer, replace(replace(replace(time, ',', ''), chr(10), ' '), chr(13), ' ') as time, replace(replace(replace(tags, ',', ''), chr(10), ' '), chr(13), ' ') as tags, replace(replace(replace(link, ',', ''), chr(10), ' '), chr(13), ' ') as link
from article_rows
