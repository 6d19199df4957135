-- Tags split at every dash.
select snapshot, code, string_split(tags, '-') as tags_array from article_rows
