-- uses: dash_overview_cards, dash_outcome_cards, dash_icu_cards, dash_lab_cards, dash_quality_cards
SELECT 'overview' AS page, * FROM (SELECT COLUMNS(*)::DOUBLE FROM dash_overview_cards)
UNPIVOT INCLUDE NULLS (value FOR card IN (COLUMNS(*)))
UNION ALL
SELECT 'outcomes' AS page, * FROM (SELECT COLUMNS(*)::DOUBLE FROM dash_outcome_cards)
UNPIVOT INCLUDE NULLS (value FOR card IN (COLUMNS(*)))
UNION ALL
SELECT 'icu' AS page, * FROM (SELECT COLUMNS(*)::DOUBLE FROM dash_icu_cards)
UNPIVOT INCLUDE NULLS (value FOR card IN (COLUMNS(*)))
UNION ALL
SELECT 'labs' AS page, * FROM (SELECT COLUMNS(*)::DOUBLE FROM dash_lab_cards)
UNPIVOT INCLUDE NULLS (value FOR card IN (COLUMNS(*)))
UNION ALL
SELECT 'quality' AS page, * FROM (SELECT COLUMNS(*)::DOUBLE FROM dash_quality_cards)
UNPIVOT INCLUDE NULLS (value FOR card IN (COLUMNS(*)))
