"""Explicit Spark schemas for the parts of UBL 2.1 documents and envelopes that are read.

Every element that may repeat is declared as an array, because a scalar field would
keep the last occurrence while lookups take the first.  Leaves are strings so that
``007`` and ``1.234,56`` survive until the normalising functions read them.  Parsing strips
each text and reads an empty one as null.  Attributes appear as ``_<name>`` beside the text
in ``_VALUE``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
CORRUPT = "_corrupt"

FROM_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "attributePrefix": "_",
    "valueTag": "_VALUE",
    "ignoreSurroundingSpaces": "true",
    "nullValue": "",
}


def _st(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


def _arr(t) -> T.ArrayType:
    return T.ArrayType(t)


TEXT = _arr(S)
UUID = _arr(_st(_VALUE=S, _schemeName=S))

TAX_SCHEME = _arr(_st(ID=TEXT, Name=TEXT))
TAX_SUBTOTAL = _st(TaxAmount=TEXT, TaxCategory=_arr(_st(Percent=TEXT, TaxScheme=TAX_SCHEME)))
TAX_TOTAL = _arr(_st(TaxSubtotal=_arr(TAX_SUBTOTAL)))

ADDRESS = _st(StreetName=TEXT, BuildingNumber=TEXT, AddressLine=_arr(_st(Line=TEXT)),
              Country=_arr(_st(IdentificationCode=TEXT)), CountrySubentity=TEXT, CityName=TEXT)
PARTY = _st(
    PartyIdentification=_arr(_st(ID=TEXT)),
    PartyName=_arr(_st(Name=TEXT)),
    PartyLegalEntity=_arr(_st(RegistrationName=TEXT)),
    PartyTaxScheme=_arr(_st(RegistrationName=TEXT, CompanyID=TEXT, TaxLevelCode=TEXT, TaxScheme=TAX_SCHEME)),
    PostalAddress=_arr(ADDRESS),
    PhysicalLocation=_arr(_st(Address=_arr(ADDRESS))),
    Contact=_arr(_st(Telephone=TEXT, ElectronicMail=TEXT)),
)
PARTY_HOLDER = _arr(_st(Party=_arr(PARTY)))

MONETARY_TOTAL = _arr(_st(
    LineExtensionAmount=TEXT, AllowanceTotalAmount=TEXT, TaxExclusiveAmount=TEXT, TaxInclusiveAmount=TEXT,
    PayableAmount=TEXT, ChargeTotalAmount=TEXT, PayableRoundingAmount=TEXT))

ALLOWANCE = _arr(_st(Amount=TEXT))
ITEM_ID = _arr(_st(ID=TEXT))
LINE = _st(
    ID=TEXT, InvoicedQuantity=TEXT, CreditedQuantity=TEXT, DebitedQuantity=TEXT, LineExtensionAmount=TEXT,
    AllowanceCharge=ALLOWANCE, TaxTotal=TAX_TOTAL, WithholdingTaxTotal=TAX_TOTAL,
    Item=_arr(_st(Description=TEXT, SellersItemIdentification=ITEM_ID, StandardItemIdentification=ITEM_ID,
                  BuyersItemIdentification=ITEM_ID)),
    Price=_arr(_st(PriceAmount=TEXT, AllowanceCharge=ALLOWANCE)),
)

DOCUMENT = _st(
    ID=TEXT, UUID=UUID, IssueDate=TEXT, IssueTime=TEXT, CustomizationID=TEXT, ProfileID=TEXT,
    InvoiceTypeCode=TEXT, CreditNoteTypeCode=TEXT, DebitNoteTypeCode=TEXT, DocumentType=TEXT, ParentDocumentID=TEXT,
    OrderReference=_arr(_st(ID=TEXT, IssueDate=TEXT)),
    PaymentMeans=_arr(_st(PaymentMeansCode=TEXT, PaymentID=TEXT)),
    BillingReference=_arr(_st(InvoiceDocumentReference=_arr(_st(ID=TEXT, UUID=UUID)))),
    AccountingSupplierParty=PARTY_HOLDER, AccountingCustomerParty=PARTY_HOLDER,
    TaxTotal=TAX_TOTAL, WithholdingTaxTotal=TAX_TOTAL,
    LegalMonetaryTotal=MONETARY_TOTAL, RequestedMonetaryTotal=MONETARY_TOTAL,
    InvoiceLine=_arr(LINE), CreditNoteLine=_arr(LINE), DebitNoteLine=_arr(LINE),
    **{CORRUPT: S},
)

ENVELOPE_PARTY = _arr(_st(PartyTaxScheme=_arr(_st(CompanyID=TEXT))))
ENVELOPE = _st(
    ID=TEXT, UUID=UUID,
    SenderParty=ENVELOPE_PARTY, ReceiverParty=ENVELOPE_PARTY,
    Attachment=_arr(_st(ExternalReference=_arr(_st(Description=TEXT)))),
    ParentDocumentLineReference=_arr(_st(DocumentReference=_arr(_st(UUID=UUID)))),
    **{CORRUPT: S},
)
