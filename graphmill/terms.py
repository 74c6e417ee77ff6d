"""IRIs and namespaces the pipeline relies on."""

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
SKOS = "http://www.w3.org/2004/02/skos/core#"
SH = "http://www.w3.org/ns/shacl#"
DCTERMS = "http://purl.org/dc/terms/"
FOAF = "http://xmlns.com/foaf/0.1/"

RDF_TYPE = RDF + "type"
RDF_LANGSTRING = RDF + "langString"
RDFS_LABEL = RDFS + "label"
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_BOOLEAN = XSD + "boolean"
XSD_DATE = XSD + "date"
XSD_DATETIME = XSD + "dateTime"
XSD_TIME = XSD + "time"
XSD_ANYURI = XSD + "anyURI"
SKOS_CONCEPT = SKOS + "Concept"
SKOS_BROADER = SKOS + "broader"

# Base IRI for keys that are not absolute IRIs.
DEFAULT_BASE = "http://example.com/"
# Namespace for classes and properties that no vocabulary defined.
MISSING_NS = "http://missing.example.com/"
# Language tag of rdf:langString values read from workbooks.
DEFAULT_LANG = "nl"

# Control sheets of a workbook.
PREFIX_SHEET = "_prefixes"
VOCAB_SHEET = "_customVoc"
# Key column of every data sheet.
CODE = "CODE"

# Prefix assumed when a workbook uses it without declaring it.
FALLBACK_PREFIXES = {"dcterms": DCTERMS}

# Columns of the combined concept view, with their SKOS properties, in view order.
CONCEPT_DEFAULT_COLUMNS = [
    ("prefLabel", SKOS + "prefLabel", RDF_LANGSTRING, None),
    ("definition", SKOS + "definition", RDF_LANGSTRING, None),
    ("altLabel", SKOS + "altLabel", RDF_LANGSTRING, None),
    ("parentCode", SKOS + "broader", None, SKOS_CONCEPT),
    ("relatedCode", SKOS + "related", None, SKOS_CONCEPT),
]
CONCEPT_VIEW_NAME = "SkosConcept"

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "datatype", "lang"]
