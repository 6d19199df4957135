-- Every complete recipe; other categories become NotKnown.
with typed as (
  select RecipeId,
         case when RecipeCategory in ('< 15 Mins', '< 30 Mins', '< 60 Mins', '< 4 Hours') then RecipeCategory else 'NotKnown' end as RecipeCategory,
         cast(case when regexp_full_match(trim(Calories), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(Calories) as double) end as float) as Calories, cast(case when regexp_full_match(trim(CholesterolContent), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(CholesterolContent) as double) end as float) as CholesterolContent, cast(case when regexp_full_match(trim(CarbohydrateContent), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(CarbohydrateContent) as double) end as float) as CarbohydrateContent, cast(case when regexp_full_match(trim(SugarContent), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(SugarContent) as double) end as float) as SugarContent, cast(case when regexp_full_match(trim(ProteinContent), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(ProteinContent) as double) end as float) as ProteinContent, cast(case when regexp_full_match(trim(RecipeServings), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(RecipeServings) as double) end as float) as RecipeServings, cast(case when regexp_full_match(trim(HighScore), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(HighScore) as double) end as float) as HighScore
  from recipes
)
select * from typed where Calories is not null and CholesterolContent is not null and CarbohydrateContent is not null and SugarContent is not null and ProteinContent is not null and RecipeServings is not null and HighScore is not null
