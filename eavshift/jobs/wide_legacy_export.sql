-- Every legacy user's current non-null value of each of the 21 names, one wide row per user.
WITH named AS (
  SELECT DISTINCT a.legacy_id, a.value, a.seq, f.attribute
  FROM profile_attributes a JOIN profile_fields f ON f.fieldid = a.fieldid
  WHERE a.legacy_id IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY legacy_id, attribute ORDER BY seq DESC) AS rn
                 FROM named WHERE value IS NOT NULL)
  WHERE rn = 1
)
SELECT u.legacy_id,
       max(CASE WHEN attribute = 'title' THEN value END) AS title,
       max(CASE WHEN attribute = 'department' THEN value END) AS department,
       max(CASE WHEN attribute = 'address' THEN value END) AS address,
       max(CASE WHEN attribute = 'phonenumber' THEN value END) AS phonenumber,
       max(CASE WHEN attribute = 'homephonenumber' THEN value END) AS homephonenumber,
       max(CASE WHEN attribute = 'mobile' THEN value END) AS mobile,
       max(CASE WHEN attribute = 'hiredate' THEN value END) AS hiredate,
       max(CASE WHEN attribute = 'biography' THEN value END) AS biography,
       max(CASE WHEN attribute = 'expertise' THEN value END) AS expertise,
       max(CASE WHEN attribute = 'alternateemail' THEN value END) AS alternateemail,
       max(CASE WHEN attribute = 'homeaddress' THEN value END) AS homeaddress,
       max(CASE WHEN attribute = 'location' THEN value END) AS location,
       max(CASE WHEN attribute = 'gender' THEN value END) AS gender,
       max(CASE WHEN attribute = 'birthdate' THEN value END) AS birthdate,
       max(CASE WHEN attribute = 'country' THEN value END) AS country,
       max(CASE WHEN attribute = 'hobbies_interest' THEN value END) AS hobbies_interest,
       max(CASE WHEN attribute = 'relationshipstatus' THEN value END) AS relationshipstatus,
       max(CASE WHEN attribute = 'company' THEN value END) AS company,
       max(CASE WHEN attribute = 'counter' THEN value END) AS counter,
       max(CASE WHEN attribute = 'jobtitle' THEN value END) AS jobtitle,
       max(CASE WHEN attribute = 'education' THEN value END) AS education
FROM (SELECT DISTINCT legacy_id FROM named) u
LEFT JOIN latest l ON l.legacy_id = u.legacy_id
GROUP BY u.legacy_id
