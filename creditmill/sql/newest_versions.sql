-- The cleaned version of each loan that stands after all updates.
SELECT * FROM cleaned_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
