"""Domain constants: the codes and names used in the office's tables and file systems."""

# Batch statuses.
BATCH_NOT_LOADED = 1
BATCH_LOADED = 2
BATCH_FINISHED = 6

# Form statuses.
FORM_LOADED = 1
FORM_ACCEPTED = 8
FORM_REJECTED = 10
FORM_DELETED = 12
FORM_HELD = 17
CLOSED_FORM_STATUSES = (FORM_ACCEPTED, FORM_REJECTED, FORM_DELETED)
INVALID_FORM_STATUSES = (3, 4, 13, 14, 15)

# Form event types.
FORM_IDENTIFIED = 3
FORM_SENT_TO_QA = 4
QA_OUTCOMES = (5, 8, 19)

# Batch event types.
BATCH_STORED = 6

# Lock types, which identify the entity type that a lock's ID refers to.
LETTER_LOCK = 1
FORM_LOCK = 2

# The source tables that `linked_record` combines.
IMAGE = "image"
IMAGE_EVENT = "image_event"
IMAGE_EXCEPTION = "image_exception"
IMAGE_COMMENT = "image_comment"
FORM_ISSUE = "form_issue"
ATTACHMENT = "attachment"
ENTITY_LOCK = "entity_lock"
IMAGE_NOTES = (IMAGE_EVENT, IMAGE_EXCEPTION, IMAGE_COMMENT)
LINKED_SOURCES = (IMAGE, *IMAGE_NOTES, FORM_ISSUE, ATTACHMENT, ENTITY_LOCK)

# Scanner names by site.
SITE_SCANNERS = {
    "cardiff": ("scan_sim_1", "scan_sim_2", "scan_sim_3"),
    "belfast": ("scan_ni",),
    "scotland": ("scan_scot",),
}

# Account IDs of the storage team.
STORAGE_TEAM = (88, 126, 127, 128, 130, 269, 991, 1034, 1551, 1951)

# Disk areas that a batch passes through.
PRE_OCR = "Batches_PRE_OCR"
FIRST_QUEUE = "Batches_HOTFOLDER"
SECOND_QUEUE = "Batches_HOTFOLDER2"
DATA = "Batches_DATA"
POST_OCR = "Batches_POST_OCR"
PROCESSING_FAILED = "Batches_PROCESSING_FAILED"
OCR_QUEUES = (FIRST_QUEUE, SECOND_QUEUE)
LOADER_AREAS = (DATA, POST_OCR)
WORKING_AREAS = (PRE_OCR, *OCR_QUEUES, *LOADER_AREAS, PROCESSING_FAILED)

# Disk areas subject to a retention period.
DATA_BACKUP = "Batches_DATA_BACKUP"
PRE_OCR_BACKUP = "Batches_PRE_OCR_BACKUP"
POST_OCR_BACKUP = "Batches_POST_OCR_BACKUP"
RESCAN = "Batches_RESCAN"
HEADERS = "Batches_HEADERS"
LOGS = "logs"
BACKUP_AREAS = (DATA_BACKUP, PRE_OCR_BACKUP, POST_OCR_BACKUP)
LOADER_BACKUPS = {DATA: DATA_BACKUP, POST_OCR: POST_OCR_BACKUP}

# Disk areas for manual review and job schedules.
REVIEW_IMAGES = "image"
REVIEW_LEDGER = "ledger"
REVIEW_PENDING = "Work"
REVIEW_RELEASED = "Release"
REVIEW_BREACHED = "Identified_Breach"
REVIEW_AREAS = (REVIEW_PENDING, REVIEW_RELEASED, REVIEW_BREACHED)
SCHEDULES = "schedules"

# Batch folder name prefixes.
BATCH_PREFIXES = ("ENW_", "SC_", "NI_")

# Special files inside a batch folder.
SCANNED_MARKER = "batch.scanned"
PROCESSED_MARKER = "batch.processed"
FAILED_MARKER = "batch.failed"
PAGE_INDEX = "docinfo.txt"
SCAN_SUFFIX = ".tif"

# Scanned document types that have no content for OCR.
ENVELOPE_KIND = "ENVELOPE"
LETTER_KIND = "COVLETT"
