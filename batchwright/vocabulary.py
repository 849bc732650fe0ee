"""CRM constants: object types, tag categories and special tag names."""

# Values of `model_tags.model_type`. An entity is a company.
ENTITY = "Entity"
CASE = "Case"
CONTACT = "Contact"
OBJECT_TYPES = (ENTITY, CASE, CONTACT)

# Values of `tags.tag_category_id`.
COUNTRY_CATEGORY = 1
BATCH_CATEGORY = 2
REGION_CATEGORY = 3
DECISION_CATEGORY = 4
OTHER_CATEGORY = 5

# Tag names matched regardless of category: schools, public bodies and paused investigations.
UNQUALIFIED_TAGS = ("EDU", "GOV")
ON_HOLD_TAG = "Investigation On-Hold"

# Tags added by a launch: `Batch <n>` on every object, plus one that depends on the object type.
BATCH_PREFIX = "Batch"
CLIENT_APPROVED_TAG = "Client Approved"
SEND_EMAILS_TAG = "Send Scheduled Emails"
