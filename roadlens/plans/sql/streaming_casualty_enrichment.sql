WITH acc AS (SELECT DISTINCT ON (Accident_Index) * FROM accidents)
SELECT cas.Accident_Index, cas.Casualty_Reference, cas.Casualty_Severity, acc.Police_Force, acc.Accident_Severity, acc.Speed_limit
FROM casualties cas JOIN acc ON cas.Accident_Index = acc.Accident_Index
