SELECT DISTINCT person_id, household_id, target FROM persons WHERE parentesco1 = 1
